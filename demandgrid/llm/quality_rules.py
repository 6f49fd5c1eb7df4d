"""Quality rules learned from labelled documents, as Spark expressions.

Statistics of each text come from built-in functions. From a bounded sample of
labelled documents, sequential covering learns a decision list: it grows a
conjunction of thresholds that covers poor documents and few good ones, prunes
it on rows held back, keeps it if it is precise there, and goes on with the
documents that are left. The list becomes one conditional expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"
#: Labelled documents that the rules are learned from at most.
SAMPLE = 5000
#: A rule must hold for this share of poor documents among those it covers on held-back rows, and cover so many.
PRECISION, COVER = 0.95, 3
#: Documents with fewer words, or with more than this percentage of them repeated, always fail.
LEAST_WORDS, MOST_REPEATED = 50, 50

Condition = tuple[str, str, float]
COMPARE = {"<=": operator.le, ">": operator.gt}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of three that occur twice or more in the text."""

    def covered(grams: Column) -> Column:
        places = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        same = lambda all_, k, x: F.coalesce(F.get(all_, k)["g"] == x["g"], F.lit(False))
        twice = lambda all_: F.filter(all_, lambda x, k: same(all_, k - 1, x) | same(all_, k + 1, x))
        starts = F.sort_array(F.transform(_let(places, twice), lambda x: x["i"]))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n"), (i + 3).alias("end"))
        return F.aggregate(starts, nothing, add)["n"]

    def counted(w: Column) -> Column:
        grams = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        some = lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0)
        return F.when(F.size(w) < 4, 0).otherwise(_let(grams, some))

    return _let(words, counted)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts for one text; all 0 for null. Words are runs of characters other than white space of ASCII."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.regexp_count(text, F.lit(WORD)),
        "word_chars": F.length(F.regexp_replace(text, BLANK, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeated_words(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), BLANK)),
    }
    return {name: count.cast("long") for name, count in counts.items()}


#: What the rules may compare: sizes, and shares that do not depend on the length of a text.
#: Each takes a function that gives the column of a count.
FEATURES = {
    "n_words": lambda of: of("n_words").cast("double"),
    "mean_word": lambda of: F.try_divide(of("word_chars"), of("n_words")),
    "symbols": lambda of: F.try_divide(of("n_symbols"), of("n_words")),
    "duplicate_lines": lambda of: F.try_divide(of("n_dup_lines"), of("n_lines")),
    "repeated_words": lambda of: F.try_divide(of("n_repeat_words"), of("n_words")),
}


def features() -> list[Column]:
    return [F.coalesce(make(F.col), F.lit(0.0)).alias(name) for name, make in FEATURES.items()]


def _covers(rule: list[Condition], row: dict) -> bool:
    return all(COMPARE[sign](row[name], limit) for name, sign, limit in rule)


def _best_condition(rows: list[tuple[dict, bool]]) -> tuple[float, Condition | None]:
    """The threshold with the highest gain: poor rows kept, times the growth of the log of their share."""
    poor = sum(bad for _, bad in rows)
    before, best = math.log(poor / len(rows)), (1e-9, None)
    for name in FEATURES:
        ordered = sorted((row[name], bad) for row, bad in rows)
        bad_so_far = 0
        for i in range(len(ordered) - 1):
            bad_so_far += ordered[i][1]
            if ordered[i][0] != ordered[i + 1][0]:
                limit = (ordered[i][0] + ordered[i + 1][0]) / 2
                for sign, bad, n in (("<=", bad_so_far, i + 1), (">", poor - bad_so_far, len(ordered) - i - 1)):
                    if bad and (gain := bad * (math.log(bad / n) - before)) > best[0]:
                        best = gain, (name, sign, limit)
    return best


def learn_rules(rows: list[tuple[dict, bool]]) -> list[list[Condition]]:
    """Conjunctions that mark poor documents, in order, from (features, is it poor) rows."""
    rules = []
    while True:
        grow, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule, left = [], grow
        while any(bad for _, bad in left) and not all(bad for _, bad in left):
            condition = _best_condition(left)[1]
            if condition is None:
                break
            rule.append(condition)
            left = [r for r in left if _covers([condition], r[0])]

        def worth(n: int) -> tuple[float, int]:
            found = [bad for row, bad in held if _covers(rule[:n], row)]
            return (2 * sum(found) - len(found)) / max(1, len(found)), len(found)

        if not rule:
            return rules
        rule = rule[: max(range(1, len(rule) + 1), key=worth)]
        value, covered = worth(len(rule))
        if covered < COVER or value < 2 * PRECISION - 1:
            return rules
        rules.append(rule)
        rows = [r for r in rows if not _covers(rule, r[0])]


def base_failed(of: Callable[[str], Column] = F.col) -> Column:
    return (of("n_words") < LEAST_WORDS) | (of("n_repeat_words") * 100 > of("n_words") * MOST_REPEATED)


def verdict(rules: list[list[Condition]], of: Callable[[str], Column] = F.col) -> Column:
    """One conditional expression over the features: false where a rule applies, else true."""
    result = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        applies = F.lit(True)
        for name, sign, limit in rule:
            applies &= COMPARE[sign](F.coalesce(FEATURES[name](of), F.lit(0.0)), F.lit(limit))
        result = result.when(applies, F.lit(False))
    return result.otherwise(F.lit(True))


def learn_from(documents: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Rules from at most SAMPLE labelled documents, chosen by a hash of their ids."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = texts.select("doc_id", "quality", *(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
    rows = counted.select("quality", *features(), "doc_id").collect()
    rows.sort(key=lambda r: (hash(r["doc_id"]) * 2654435761 % 2**32, r["n_words"]))
    return learn_rules([(r.asDict(), r["quality"] == 0) for r in rows])


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add statistics of ``text``, ``base_failed``, and ``kept``, the verdict of the learned rules.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 poor, 1 good); other labels are ignored. All columns of the
    documents stay, but those with a new column's name are replaced. Null texts
    have no words and fail. Without labels of both kinds only the base rule
    decides; an empty table gives none.
    """
    verdict_of_rules = verdict(learn_from(documents, labels))
    counted = documents.withColumns(text_statistics(F.col("text"))).withColumn("base_failed", base_failed())
    return counted.withColumn("kept", ~F.col("base_failed") & verdict_of_rules)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that :func:`judge` marks as kept, with the columns of ``documents`` unchanged.

    A filter on the column ``kept`` would repeat the statistics for each of their uses; here each text is counted once.
    """
    rules = learn_from(documents, labels)
    counts = F.struct(*(count.alias(name) for name, count in text_statistics(F.col("text")).items()))
    return documents.where(_let(counts, lambda c: ~base_failed(c.getField) & verdict(rules, c.getField)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(read("documents"), read("labels")).select(columns)
