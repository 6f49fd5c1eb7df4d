"""A quality classifier: gradient-boosted trees over document statistics.

The statistics of all texts are taken in one vectorised pass. The trees are
grown on histograms of a bounded sample of labelled documents. They are
complete binary trees kept in flat arrays, so a batch of documents goes down
all trees at once, one level per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.batches import pieces, utf8
from demandgrid.llm.shingles import words
from demandgrid.session import run_folder, ship_package

#: Labelled documents that the model is fitted on at most.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, SMOOTH = 80, 4, 64, 0.15, 5.0

#: Classes of bytes whose share of a text is a statistic.
CLASSES = {
    "upper": [*range(65, 91)],
    "digits": [*range(48, 58)],
    "stops": list(b".,;:!?"),
    "symbols": list(b"#*$%&|<>"),
    "other_signs": list(b"\"'()+-/=@[]\\^_`{}~"),
    "blanks": [9, 11, 12, 13, 32],
    "breaks": [10],
    "beyond_ascii": [*range(128, 256)],
}
STATISTICS = ("bytes", "words", "mean_word", "distinct_words", "most_frequent_word", "same_as_before", "repeated_pairs", *CLASSES)
_KIND = np.full(256, len(CLASSES), np.int64)
for _i, _values in enumerate(CLASSES.values()):
    _KIND[_values] = _i


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of STATISTICS for each text; all 0 for an empty one."""
    n, size = len(offsets) - 1, np.diff(offsets)
    width = len(CLASSES) + 1
    text = np.repeat(np.arange(n) * width, size)
    shares = np.bincount(text + _KIND[data], minlength=n * width).reshape(n, width)[:, :-1] / np.maximum(size, 1)[:, None]
    hashes, bounds = words(data, offsets)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(n), count)
    per_word = np.maximum(count, 1)

    def groups(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys of each text, and how often the most frequent one occurs."""
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)])
        most = np.zeros(n)
        np.maximum.at(most, owner[first], np.diff(np.append(first, len(keys))))
        return np.bincount(owner[first], minlength=n), most

    distinct, most = groups(hashes, owner)
    inner = owner[1:] == owner[:-1]
    pairs = (hashes[1:] * np.uint64(31) + hashes[:-1])[inner]
    pair_owner = owner[1:][inner]
    again = np.bincount(pair_owner, (hashes[1:] == hashes[:-1])[inner], n)
    new_pairs = groups(pairs, pair_owner)[0]
    letters = size * (1 - shares[:, -3] - shares[:, -2])
    columns = [size, count, letters / per_word, distinct / per_word, most / per_word, again / per_word, (np.maximum(count - 1, 0) - new_pairs) / per_word]
    return np.column_stack([*columns, shares])


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch["text"])
        rows = [statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets)]
        rows = np.concatenate(rows or [np.zeros((0, len(STATISTICS)))])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in rows.T)], ["doc_id", *STATISTICS])


@dataclass(frozen=True)
class Trees:
    """Feature and threshold of every inner node, values of the leaves, by tree; and the score to start from."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive label for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(DEPTH):
            beyond = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.limit[trees, node]
            node = 2 * node + 1 + beyond
        total = self.start + self.leaf[trees, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, positive: np.ndarray) -> Trees:
    """Boost trees on the logistic loss. With one kind of label, or no rows, the score is constant."""
    inner, n, width = 2**DEPTH - 1, len(rows), len(STATISTICS)
    mean = (positive.sum() + 0.5) / (n + 1)
    start = float(np.log(mean / (1 - mean)))
    if not n or positive.all() or not positive.any():
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower")
    bins = np.column_stack([np.searchsorted(edges[:, j], rows[:, j], "left") for j in range(width)])
    cells = bins + np.arange(width) * BINS
    total = np.full(n, start)
    features, limits, leaves = [], [], []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = positive - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            at = (cells + (node - first)[:, None] * (width * BINS)).ravel()
            sums = [np.bincount(at, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2) for x in (slope, curve)]
            (g, h), (all_g, all_h) = sums, (x[:, :, -1:] for x in sums)
            gain = g**2 / (h + SMOOTH) + (all_g - g) ** 2 / (all_h - h + SMOOTH) - all_g**2 / (all_h + SMOOTH)
            flat = gain[:, :, :-1].reshape(count, -1)
            best = flat.argmax(axis=1)
            worth = flat[np.arange(count), best] > 1e-6
            feature[first : first + count] = np.where(worth, best // (BINS - 1), 0)
            limit[first : first + count] = np.where(worth, edges[best % (BINS - 1), best // (BINS - 1)], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > limit[node])
        at = node - inner
        leaf = RATE * np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + SMOOTH)
        total += leaf[at]
        features.append(feature)
        limits.append(limit)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(limits), np.array(leaves), start)


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): how likely each text is of good quality, from 0 to 1.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1) for those to learn from; other columns and labels are
    ignored. One row per input row; null counts as an empty text. Without
    labels of both kinds all scores are equal; an empty table gives none.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "quality-model")
    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_statistics_of, schema).write.parquet(f"{folder}/statistics")
    rows = spark.read.parquet(f"{folder}/statistics")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = rows.join(known, "doc_id")
    # Hashes are spread evenly, so a bound on them leaves little more than the sample, whatever the number of tasks.
    share = min(1.0, 1.2 * SAMPLE / max(labelled.count(), 1))
    low = F.xxhash64("doc_id") <= int(share * (2**64 - 1)) - 2**63 if share < 1 else F.lit(True)
    sample = labelled.where(low).orderBy(F.xxhash64("doc_id"), "bytes").limit(SAMPLE).toPandas()
    model = spark.sparkContext.broadcast(fit(sample[list(STATISTICS)].to_numpy(np.float64), sample["quality"].to_numpy(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.score(np.column_stack([batch[name].to_numpy() for name in STATISTICS]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and predicted label of each document; a third of the labels, chosen by id, is held out from learning."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_quality(read("documents"), read("labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
