"""Phrases whose words stand together more often than they do apart.

1. Every text is a row of word fingerprints, and prefix sums of a polynomial
   over them give the fingerprint of any phrase in one subtraction.
2. Counts are added up by fingerprint, with one place where the phrase stands.
   Single words come first; a phrase is counted only if the words in it are
   frequent, and a longer one only if all pairs in it are. What is frequent is
   told by a bit table of fixed size: in a large corpus it lets more phrases
   through, which are then counted in vain, and never holds one back.
3. Only frequent phrases are read from the texts. A second fingerprint is kept
   as its smallest and largest value; where these differ, unlike phrases share
   a fingerprint, and their occurrences are counted again by their text.
4. Scores and the choice among phrases are plain SQL over the frequent ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.llm.batches import pieces, utf8
from demandgrid.llm.shingles import mix
from demandgrid.session import run_folder, ship_package

LONGEST, TIMES, TOP = 4, 30, 2000
#: A phrase gives way to a longer one that holds it and has at least this percentage of its occurrences.
COVERED = 80
#: Bits of the place that a fingerprint has in the table of frequent ones.
TABLE_BITS = 27

_BREAK, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_SPACE[list(b" \t.,;:!?\n\v\f\r")] = True
_WORDS = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")

_LETTERS = np.random.default_rng(23).integers(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[:, 65:91] = _LETTERS[:, 97:123]
_BASE = 0x2545F4914F6CDD1D
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first n powers of the base, or of its inverse, modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(n, pow(_BASE, sign, 2**64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def _strings(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of values[start:end] from prefix sums of a polynomial; each step of the last axis is a string's item."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(1, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _power(-1, len(values) + 1)[starts]


class Words:
    """The words of some texts: the text that each is in, two fingerprints, and how many are left in its piece of text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, bits: int = 64):
        self.bits = bits
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_SPACE[data]
        # A word ends with its text, even if the next one starts with a letter.
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.text = np.searchsorted(offsets, starts, "right") - 1
        self.first = np.searchsorted(starts, offsets)
        self.prints = [mix(_strings(letters[data], starts, ends)) for letters in _LETTERS]
        piece = np.cumsum(_BREAK[data])[starts] + self.text if len(starts) else self.text
        self.left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))

    def phrases(self, size: int, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and two fingerprints of the phrases of so many words; phrases in two languages differ."""
        starts = np.flatnonzero(self.left >= max(size, 1))
        extra = languages[self.text[starts]] + np.uint64(size)
        one, two = (mix(_strings(p, starts, starts + size) + extra) for p in self.prints)
        return starts, one >> np.uint64(64 - self.bits), two


class Table:
    """Which fingerprints are frequent, as bits; others may seem so, too."""

    def __init__(self, rows):
        self.slots, self.bits = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("slot", "bits"))

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
        out[self.slots.astype(np.int64)] = self.bits
        return out


def _frequent_table(counts: DataFrame) -> Table:
    """At most 2**(TABLE_BITS - 6) numbers reach the driver, whatever the corpus."""
    place = F.col("print").bitwiseAND((1 << TABLE_BITS) - 1)
    slots = counts.groupBy(F.shiftright(place, 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(print & 63 as int)))").alias("bits"))
    return Table(slots.toPandas())


def _count(bits: int, sizes: tuple[int, ...], part: int, table: Table | None):
    """mapInArrow function: (doc, language, text) to counts of the phrases of these sizes, all of whose parts of one size are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = table.dense() if table else None
        for batch in batches:
            data, offsets = utf8(batch["text"])
            docs, languages = batch["doc"].to_numpy(), batch["language"].to_numpy().view(np.uint64)
            for a, b in pieces(offsets):
                words, language = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], bits), languages[a:b]
                if table:
                    starts, prints, _ = words.phrases(part, language)
                    known = dense[((prints & np.uint64((1 << TABLE_BITS) - 1)) >> np.uint64(6)).astype(np.int64)]
                    known = np.bincount(starts, (known >> (prints & np.uint64(63))) & np.uint64(1), len(words.left))
                    known = np.concatenate([[0], np.cumsum(known.astype(np.int64))])
                for size in sizes:
                    starts, one, two = words.phrases(size, language)
                    if table:
                        parts = size - part + 1
                        fits = known[starts + parts] - known[starts] == parts
                        starts, one, two = starts[fits], one[fits], two[fits]
                    if not len(starts):
                        continue
                    order = np.argsort(one)
                    one, two, starts = one[order], two[order].view(np.int64), starts[order]
                    first = np.flatnonzero(np.append(True, one[1:] != one[:-1]))
                    columns = {
                        "print": one[first].view(np.int64), "size": np.full(len(first), size), "n": np.diff(np.append(first, len(one))),
                        "low": np.minimum.reduceat(two, first), "high": np.maximum.reduceat(two, first),
                        "doc": docs[a:b][words.text[starts[first]]], "at": starts[first] - words.first[words.text[starts[first]]],
                    }
                    yield pa.RecordBatch.from_pydict(columns)

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow function: the phrases that stand at the places listed with each text."""
    for batch in batches:
        columns = {"lang": [], "phrase": [], "size": [], "n": []}
        for row in batch.to_pylist():
            words = _WORDS.findall((row["text"] or "").encode().lower())
            for place in row["places"]:
                phrase = b" ".join(words[place["at"] : place["at"] + place["size"]])
                for name, value in zip(columns, (row["lang"], phrase.decode(), place["size"], place["n"])):
                    columns[name].append(value)
        yield pa.RecordBatch.from_pydict(columns, pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int64()), ("n", pa.int64())]))


def _count_by_text(bits: int, prints: np.ndarray):
    """mapInArrow function: counts of the phrases with one of these fingerprints, told apart by their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for row in batch.to_pylist():
                text = (row["text"] or "").encode().lower()
                words = Words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), bits)
                strings = _WORDS.findall(text)
                for size in range(LONGEST + 1):
                    starts, one, _ = words.phrases(size, np.array([row["language"]]).view(np.uint64))
                    for at in starts[np.isin(one, prints)]:
                        found[row["lang"], b" ".join(strings[at : at + size]).decode(), size] += 1
            columns = list(zip(*((*key, n) for key, n in found.items()))) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["lang", "phrase", "size", "n"])

    return run


def frequent_phrases(documents: DataFrame, times: int = TIMES, bits: int = 64) -> DataFrame:
    """(lang, phrase, size, n): all phrases of up to ``LONGEST`` words that occur so often in a language.

    The empty phrase stands for all words of the language. Fingerprints of fewer
    ``bits`` only make more phrases share one. See :func:`collocations` for the rest.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "collocations")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    # Equal texts are interchangeable, so a place is told by a digest of its text and not by an id.
    texts = documents.select(F.xxhash64("text", lang).alias("doc"), F.xxhash64(lang).alias("language"), "text", lang.alias("lang"))
    schema = "print long, size long, n long, low long, high long, doc long, at long"
    counts, table = None, None
    for sizes, part in (((0, 1), 0), ((2,), 1), (tuple(range(3, LONGEST + 1)), 2)):
        found = texts.select("doc", "language", "text").mapInArrow(_count(bits, sizes, part, table), schema).groupBy("print").agg(
            F.first("size").alias("size"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.first("doc").alias("doc"), F.first("at").alias("at"),
        )
        found.where(F.col("n") >= times).write.parquet(f"{folder}/{sizes[-1]}")
        found = spark.read.parquet(f"{folder}/{sizes[-1]}")
        counts = found if counts is None else counts.unionByName(found)
        table = _frequent_table(found)
    # About one pair of unlike phrases in 2**64 shares a fingerprint.
    shared = counts.where("low != high").select("print").distinct()
    places = counts.join(shared, "print", "left_anti").groupBy("doc").agg(F.collect_list(F.struct("at", "size", "n")).alias("places"))
    phrases = "lang string, phrase string, size long, n long"
    found = texts.select("doc", "text", "lang").dropDuplicates(["doc"]).join(places, "doc").select("lang", "text", "places").mapInArrow(_read, phrases)
    shared_prints = shared.toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    if len(shared_prints):
        again = texts.select("language", "text", "lang").mapInArrow(_count_by_text(bits, shared_prints), phrases)
        found = found.unionByName(again.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= times))
    found.write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/phrases")


def _part(first, size):
    return F.array_join(F.slice("words", first, size), " ")


def collocations(documents: DataFrame, times: int = TIMES, top: int = TOP, bits: int = 64) -> DataFrame:
    """The phrases of 2 to 4 words in each language that hold together best.

    ``documents`` has ``text`` and ``lang``; other columns are ignored, a null
    text is empty and a null language counts as ``und``. Texts are split at
    ``. , ; : ! ?`` and line breaks, and the pieces into words at spaces and
    tabs, with A-Z as lower case.

    A phrase that occurs ``a`` times is cut in two, which occur ``l`` and ``r``
    times; its score is 2,000,000 a / (l + r), rounded down, at its worst cut.
    Phrases below ``times`` occurrences are left out, and so are those that a
    longer phrase mostly covers. The result has the first ``top`` of each
    language by score, ``a`` and phrase: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``. An empty table
    gives none.
    """
    phrases = frequent_phrases(documents, times, bits)
    long = phrases.where("size >= 2").withColumn("words", F.split("phrase", " "))
    exact = lambda c: F.col(c).cast("decimal(20,0)")

    cuts = long.select("lang", "phrase", "words", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, cast(size as int) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size").cast("int")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    scored = cuts.withColumn("x", exact("a")).withColumn("y", exact("l") + exact("r")).withColumn("score", F.expr("(2000000BD * x) div y"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, cast(size as int) - 1), s -> transform(sequence(1, cast(size as int) - s + 1), i -> array_join(slice(words, i, s), ' '))))")
    covers = long.where("size >= 3").select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    covered = F.coalesce(exact("longer") * 100 >= exact("a") * COVERED, F.lit(False))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    chosen = worst.join(covers, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("size = 0").select("lang", "n")
    return chosen.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
