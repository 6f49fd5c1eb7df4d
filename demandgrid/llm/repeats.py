"""Removal of byte strings that repeat anywhere in the corpus.

A string of ``SPAN`` bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed wherever it starts again.
The search follows a sparse enhanced suffix array:

1. Every window of ``SPAN`` bytes holds an *anchor*, the smallest hash among
   its ``GRAM``-byte strings, so equal windows hold equal anchors. Only
   suffixes at anchors are sorted, about one in thirty.
2. Anchors meet by hash. Those with the same surroundings as an earlier one
   are repeats as they stand; the first keeps representing them. Anchors that
   occur once are done.
3. The rest bring their surrounding text. Their suffixes are sorted, the
   common prefixes of neighbours give the interval tree by a stack scan, and
   within each interval the text to the left is compared the same way: where
   left extensions differ, a maximal repeat ends. Each one lists all its
   occurrences, and all but the first are removed.

Only hashes, surroundings and ranges are shuffled in steps 1 to 3; whole
texts are shuffled once, by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from demandgrid.llm.batches import lists, pieces, ranges, utf8
from demandgrid.session import run_folder, ship_package

SPAN = 100
GRAM = 32
LEFT = SPAN - GRAM
#: Stands after the end and before the start of a text; no UTF-8 text holds it.
OUTSIDE = 0xFF

_BYTE_HASH = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 6364136223846793005
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power(sign: int, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(n, pow(_BASE, sign, 2**64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.cumprod(steps)
    return _powers[sign][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position in ``data``, gram hash and hash of the surroundings of each anchor."""
    n = len(data)
    if n < SPAN:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * _power(1, n), out=sums[1:])
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * _power(-1, n - GRAM + 1)) | np.uint64(1)
    least = _sliding(np.minimum, grams, LEFT + 1)
    # Windows that would run past the end of their text count for nothing.
    ends = offsets[1:]
    past = np.minimum(ends - offsets[:-1], SPAN - 1)
    over = ranges(ends - past, past)
    least[over[over < len(least)]] = 0
    edge = np.zeros(LEFT, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), LEFT + 1) == grams)
    text = np.searchsorted(offsets, at, "right") - 1
    first, last = np.maximum(at - LEFT, offsets[text]), np.minimum(at + SPAN, ends[text])
    around = (sums[last] - sums[first]) * _power(-1, n)[first] + (at - first).astype(np.uint64)
    return text, at, grams[at], _mix(around)


def _by_bucket(n_buckets: int, grams: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket of gram hashes, with the columns' values as lists."""
    bucket = (grams >> np.uint64(20)) % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    offsets = np.append(starts, len(order))
    return pa.RecordBatch.from_pydict(
        {"bucket": pa.array(found.astype(np.int32))} | {k: lists(v[order], offsets) for k, v in columns.items()}
    )


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks])


def anchor_lists(n_buckets: int):
    """mapInArrow function: (doc, tie, text) to anchors in lists by bucket.

    ``place`` is ``tie`` and position in one number. Equal surroundings within
    a batch are sent once, with the first place; the others are sent as found
    (gram 0) and spread by place, so a frequent passage does not fill a bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            doc, tie = batch["doc"].to_numpy(), batch["tie"].to_numpy()
            parts = []
            for a, b in pieces(offsets):
                text, at, gram, around = find_anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                place = (tie[a + text] << 32) | (at + offsets[a] - offsets[a + text])
                parts.append((gram.view(np.int64), around.view(np.int64), doc[a + text], place))
            if not parts or not sum(len(p[0]) for p in parts):
                continue
            gram, around, doc_, place = (np.concatenate(x) for x in zip(*parts))
            later, _ = _repeated(gram, around, doc_, place)
            key = np.where(later, _mix(place.view(np.uint64)), gram.view(np.uint64))
            yield _by_bucket(
                n_buckets, key, {"gram": np.where(later, 0, gram), "around": around, "doc": doc_, "place": place}
            )

    return run


def _repeated(gram, around, doc, place) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors have the surroundings of an earlier one; which are first of theirs but share a gram."""
    order = np.lexsort((place, doc, around, gram))
    g, a, d, p = gram[order], around[order], doc[order], place[order]
    new_gram = np.append(True, g[1:] != g[:-1])
    first = new_gram | np.append(True, a[1:] != a[:-1])
    lead = np.maximum.accumulate(np.where(first, np.arange(len(g)), 0))
    later, shared = np.zeros(len(g), bool), np.zeros(len(g), bool)
    later[order] = (d != d[lead]) | (p != p[lead])
    group = np.cumsum(new_gram) - 1
    shared[order] = first & (np.bincount(group, weights=first)[group] > 1)
    return later, shared


def meet(table: pa.Table) -> pa.Table:
    """One bucket of anchors: repeats as they stand (gram null), and those whose text must be compared."""
    gram, around, doc, place = (_flat(table, c) for c in ("gram", "around", "doc", "place"))
    found = gram == 0
    rest = np.flatnonzero(~found)
    later, shared = _repeated(gram[rest], around[rest], doc[rest], place[rest]) if len(rest) else (found[:0],) * 2
    found[rest] = later
    keep = found.copy()
    keep[rest] |= shared
    return pa.table(
        {"doc": doc[keep], "place": place[keep], "gram": pa.array(gram[keep], mask=found[keep])}
    )


def surroundings(n_buckets: int):
    """mapInArrow function: texts with the anchors to compare, to anchors with text around them, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            n = np.diff(batch["places"].offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), n)
            place = batch["places"].flatten().to_numpy()
            gram = batch["grams"].flatten().to_numpy()
            for a in range(0, len(place), 1 << 17):
                r, p, g = row[a : a + (1 << 17)], place[a : a + (1 << 17)], gram[a : a + (1 << 17)]
                around = np.empty((len(p), LEFT + SPAN), np.uint8)
                for c in range(0, len(p), 2048):
                    part = slice(c, c + 2048)
                    first, last = offsets[r[part]][:, None], offsets[r[part] + 1][:, None]
                    at = first + (p[part] & 0xFFFFFFFF)[:, None] + np.arange(-LEFT, SPAN)
                    around[part] = np.where((at >= first) & (at < last), data[np.clip(at, 0, len(data) - 1)], OUTSIDE)
                words = around.view(np.int64)  # 21 numbers of 8 bytes hold the 168
                columns = {"gram": g, "doc": batch["doc"].to_numpy()[r], "place": p, "around": np.arange(len(p))}
                out = _by_bucket(n_buckets, g.view(np.uint64), columns)
                order, bounds = out["around"].flatten().to_numpy(), out["around"].offsets.to_numpy()
                text = lists(words[order].ravel(), bounds * words.shape[1])
                yield out.set_column(4, "around", text)

    return run


def _intervals(common: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stack scan of neighbours' common prefix lengths: (length, first, last) of every interval.

    ``common[i]`` belongs to rows i - 1 and i; ``common[0]`` is -1. ``least`` is the smallest length wanted at each row.
    """
    lengths, firsts, lasts = [], [], []
    stack = [(-1, 0)]
    for i, c in enumerate(common.tolist() + [-1]):
        first = i - 1
        while c < stack[-1][0]:
            length, first = stack.pop()
            lengths.append(length)
            firsts.append(first)
            lasts.append(i - 1)
        if c > stack[-1][0]:
            stack.append((c, first))
    out = [np.array(x, np.int64) for x in (lengths, firsts, lasts)]
    keep = out[0] >= least[out[1]]
    return out[0][keep], out[1][keep], out[2][keep]


def _common(rows: np.ndarray, width: int) -> np.ndarray:
    """Common prefix length of each row with the one before it."""
    differ = rows[1:] != rows[:-1]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), width)


def maximal_repeats(table: pa.Table) -> pa.Table:
    """One bucket of anchors with their text: the ranges that repeat an earlier occurrence."""
    gram, doc, place = (_flat(table, c) for c in ("gram", "doc", "place"))
    around = _flat(table, "around").view(np.uint8).reshape(len(gram), LEFT + SPAN)
    order = np.lexsort((place, doc))
    time = np.zeros(len(doc), np.int64)  # equal for a row that is there twice
    time[order[1:]] = np.cumsum((np.diff(doc[order]) != 0) | (np.diff(place[order]) != 0))
    right = np.ascontiguousarray(around[:, LEFT:])
    left = np.ascontiguousarray(around[:, LEFT - 1 :: -1])
    room = (right != OUTSIDE).sum(axis=1), (left != OUTSIDE).sum(axis=1)

    # The suffix array of the anchors, and its intervals.
    suffix = np.lexsort((right.view(f"S{SPAN}").ravel(), gram))
    common = np.append(-1, np.where(gram[suffix][1:] == gram[suffix][:-1], _common(right[suffix], SPAN), -1))
    length, first, last = _intervals(common, np.full(len(common), GRAM))
    # All members of every interval, in the order of their text to the left.
    to_left = np.empty(len(doc), np.int64)
    to_left[np.argsort(left.view(f"S{LEFT}").ravel())] = np.arange(len(doc))
    # All ranges of an anchor hold the anchor, so together they reach as far as the longest to either side.
    reach = np.zeros((2, len(doc)), np.int32)
    size = last - first + 1
    done, total = 0, np.cumsum(size)
    while done < len(size):
        upto = max(done + 1, int(np.searchsorted(total, total[done] + 200_000)))
        part = slice(done, upto)
        done = upto
        inner = np.repeat(np.arange(part.start, min(part.stop, len(size))), size[part])
        member = suffix[ranges(first[part], size[part])]
        order = np.lexsort((to_left[member], inner))
        inner, member = inner[order], member[order]
        same = np.append(-1, np.where(inner[1:] == inner[:-1], _common(left[member], LEFT), -1))
        back, a, b = _intervals(same, np.maximum(SPAN - length[inner], 0))
        count = b - a + 1
        if not len(count):
            continue
        who = member[ranges(a, count)]
        begins = np.cumsum(count) - count
        earliest = np.minimum.reduceat(time[who], begins)
        ahead = np.minimum(np.repeat(length[inner[a]], count), room[0][who])
        behind = np.minimum(np.repeat(back, count), room[1][who])
        again = (time[who] > np.repeat(earliest, count)) & (ahead + behind >= SPAN)
        np.maximum.at(reach[0], who[again], behind[again])
        np.maximum.at(reach[1], who[again], ahead[again])
    who = np.flatnonzero(reach[1])
    return pa.table({"doc": doc[who], "place": place[who], "behind": reach[0][who], "ahead": reach[1][who]})


def whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of each UTF-8 character that it holds a part of."""
    character = np.cumsum((text & 0xC0) != 0x80)
    return (np.bincount(character[gone], minlength=character[-1] + 1) > 0)[character]


def cut(batches: Iterator[pa.RecordBatch], whole: bool = False) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated ranges, with the counts of what went."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        bounds = batch["places"].offsets.to_numpy()
        at = batch["places"].flatten().to_numpy() & 0xFFFFFFFF
        starts = at - batch["behind"].flatten().to_numpy()
        ends = at + batch["ahead"].flatten().to_numpy()
        removed, spans, kept = [], [], []
        for i in range(batch.num_rows):
            text = data[offsets[i] : offsets[i + 1]]
            own = slice(bounds[i] - bounds[0], bounds[i + 1] - bounds[0])
            a, b = np.maximum(starts[own], 0), np.minimum(ends[own], len(text))
            if len(a):
                change = np.bincount(a, minlength=len(text) + 1) - np.bincount(b, minlength=len(text) + 1)
                gone = np.cumsum(change[:-1]) > 0
                gone = whole_characters(text, gone) if whole else gone
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                text = text[~gone]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text.tobytes())
        yield pa.RecordBatch.from_pydict(
            {
                "row": batch["row"],
                "n_bytes": np.diff(offsets),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def remove_repeats(documents: DataFrame, whole: bool = False) -> DataFrame:
    """Remove each byte covered by a ``SPAN``-byte string that also starts earlier in the corpus.

    ``documents`` has ``doc_id`` and ``text``. The result has one row per input
    row: its other columns, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining bytes, which may cut a character
    in two; if ``whole``, what is left of such a character is removed as well. Columns that have one of these names are replaced. Null texts count as empty, texts shorter than
    ``SPAN`` bytes stay whole, and a null id comes before all others. Different
    texts under one id are ordered by checksum; an exact repeat of a row is
    the same document, so it gets the same result. An empty table gives none.
    """
    spark = documents.sparkSession
    ship_package(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = documents.drop("text", "n_bytes", "n_removed", "n_spans", "kept")
    docs = documents.select(
        F.struct(*others.columns).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        (F.crc32(F.coalesce("text", F.lit(""))) / 2).cast("long").alias("tie"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    numbers = "gram array<long>, around array<long>, doc array<long>, place array<long>"
    folder = run_folder(spark, "repeats")
    (
        docs.select("doc", "tie", "text").mapInArrow(anchor_lists(n), f"bucket int, {numbers}")
        .groupBy("bucket")
        .applyInArrow(meet, "doc long, place long, gram long")
        .write.parquet(f"{folder}/anchors")
    )
    anchors = spark.read.parquet(f"{folder}/anchors").withColumn("tie", F.shiftright("place", 32))
    compare = (
        anchors.where("gram is not null").groupBy("doc", "tie")
        .agg(F.collect_list(F.struct("place", "gram")).alias("x")).select("doc", "tie", "x.place", "x.gram")
        .toDF("doc", "tie", "places", "grams")
    )
    repeats = (
        docs.join(compare, ["doc", "tie"])
        .mapInArrow(surroundings(n), "bucket int, gram array<long>, doc array<long>, place array<long>, around array<long>")
        .groupBy("bucket")
        .applyInArrow(maximal_repeats, "doc long, place long, behind int, ahead int")
        .withColumn("tie", F.shiftright("place", 32))
    )
    known = anchors.where("gram is null").select("doc", "place", F.lit(LEFT).alias("behind"), F.lit(SPAN).alias("ahead"), "tie")
    gone = (
        repeats.unionByName(known).groupBy("doc", "tie")
        .agg(F.collect_list(F.struct("place", "behind", "ahead")).alias("x"))
        .select("doc", "tie", F.col("x.place").alias("places"), "x.behind", "x.ahead")
    )
    none = {c: F.coalesce(c, F.array().cast(f"array<{t}>")) for c, t in (("places", "long"), ("behind", "int"), ("ahead", "int"))}
    result = StructType([StructField("row", others.schema), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())])
    return (
        docs.join(gone, ["doc", "tie"], "left").withColumns(none)
        .mapInArrow(lambda batches: cut(batches, whole), result).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
