"""Near-duplicate documents by weighted and plain sampling of shingles.

Each text is a set of weighted five-word shingles (:mod:`shingles`). Two texts
are similar if their weighted or their plain Jaccard similarity is high: the
first looks past common wording, the second past a few rare words in which
texts of common wording differ. Improved consistent weighted sampling draws
``BANDS * ROWS`` shingles from a text so that two texts draw the same one with
a probability equal to their weighted similarity, and least hashes draw as many
by the plain one. Texts that agree on all draws of a band meet in a bucket;
there the exact similarities decide. At a similarity of 0.8 a pair meets with a
probability of 0.997, and more often above.

Equal texts are one text from the start, also where words are counted, so that
copies do not change what is similar. Of buckets with the same texts one is
searched. A bucket's texts are linked by a search that compares each text only
with those not yet reached, so it yields a tree of links, not all pairs. Buckets of more than ``GROUP`` texts are split
into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.batches import lists, pieces, utf8
from demandgrid.llm.components import components
from demandgrid.llm.hot_keys import join_by_size
from demandgrid.llm.shingles import RARE, mix, shingles, words
from demandgrid.session import run_folder, ship_package

SIMILARITY = 0.8
BANDS, ROWS = 11, 4
#: Texts that one task compares with each other at most, from each of two blocks.
GROUP = 1000

_SEEDS = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_digest(text: Column) -> Column:
    """What tells texts apart; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each word occurs."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        found = []
        for a, b in pieces(offsets):
            hashes, bounds = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            text = np.repeat(np.arange(b - a), np.diff(bounds))
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            found.append(hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]])
        word, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n.astype(np.int64)})


def frequent_words(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and inverse document frequencies of the words in at least one of ``RARE`` distinct texts.

    There are at most ``RARE`` times as many as a text has distinct words on average.
    """
    total = documents.select("digest").distinct().count()
    rows = (
        documents.select("digest", "text").dropDuplicates(["digest"]).select("text").mapInArrow(count_words, "word long, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * RARE >= total).toPandas()
    )
    word = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    return word[order], np.log(total / rows["n"].to_numpy(np.float64)[order]).astype(np.float32)


def samples(text: np.ndarray, gram: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One row of bucket keys for each text number in ``text``, which is in order: ``BANDS`` weighted, then ``BANDS`` plain.

    For weighted draw k each shingle gets r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1) from its
    hash; t = floor(ln(weight) / r + b), and the least ln(c) - r * (t - b + 1) wins.
    For a plain draw the least product of hash and seed wins.
    """
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    log_weight = np.log(weight)
    drawn = np.empty((len(starts), 2 * BANDS * ROWS), np.uint64)
    unit = np.float32(2.0**-24)
    low = np.uint64(0xFFFFFF)
    uniform = lambda bits: (bits.astype(np.int32).astype(np.float32) + np.float32(0.5)) * unit
    for k, seed in enumerate(_SEEDS):
        one = mix(gram * seed)
        two = one * np.uint64(0xBF58476D1CE4E5B9)
        two ^= two >> np.uint64(31)
        r = -np.log(uniform(one & low) * uniform((one >> np.uint64(24)) & low))
        c = -np.log(uniform(two & low) * uniform((two >> np.uint64(24)) & low))
        b = uniform((one >> np.uint64(48)) << np.uint64(8))
        t = np.floor(log_weight / r + b)
        rank = np.log(c) - r * (t - b + 1) + np.float32(1000)  # above 0, so that its bits are in order
        mark = (gram ^ (t.astype(np.int64).view(np.uint64) * seed)) >> np.uint64(32)
        drawn[:, k] = np.minimum.reduceat((rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | mark, starts)
        drawn[:, BANDS * ROWS + k] = np.minimum.reduceat(gram * seed, starts)
    keys = np.zeros((len(starts), 2 * BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + drawn[:, row::ROWS] + np.arange(1, 2 * BANDS + 1, dtype=np.uint64))
    return keys


def bucket_keys(known: np.ndarray, weights: np.ndarray):
    """mapInArrow function: (doc, digest, text) to (doc, digest, keys); texts without words have no keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys, sizes = [np.zeros(0, np.int64)], np.zeros(batch.num_rows + 1, np.int64)
            for a, b in pieces(offsets, 1 << 18):
                found = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], known, weights)
                if len(found[0]):
                    keys.append(samples(*found).view(np.int64).ravel())
                    sizes[a + 1 + np.unique(found[0])] = 2 * BANDS
            out = lists(np.concatenate(keys), np.cumsum(sizes))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["digest"], out], ["doc", "digest", "keys"])

    return run


def link(known: np.ndarray, weights: np.ndarray, similarity: float):
    """applyInArrow function: the texts of a bucket to a forest of links between similar ones."""

    def run(table: pa.Table) -> pa.Table:
        docs = pa.StructArray.from_arrays([table[c].combine_chunks() for c in ("doc", "digest")], ["doc", "digest"])
        data, offsets = utf8(table["text"].combine_chunks())
        parts = [(a, shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], known, weights)) for a, b in pieces(offsets)]
        text = np.concatenate([a + p[0] for a, p in parts])
        _, gram = np.unique(np.concatenate([p[1] for _, p in parts]), return_inverse=True)
        weight = np.concatenate([p[2] for _, p in parts]).astype(np.float64)
        total, size = np.bincount(text, weight, len(docs)), np.bincount(text, minlength=len(docs))
        own = np.zeros(gram.max() + 1)
        bounds = np.searchsorted(text, np.arange(len(docs) + 1))
        links = []
        waiting = np.ones(len(docs), bool)
        for seed in range(len(docs)):
            reached = [seed] if waiting[seed] else []
            waiting[seed] = False
            while reached:
                at = reached.pop()
                # Only texts of a fitting total or size can be similar; the others are not looked at.
                fits = lambda x: (x >= similarity * x[at] - 1e-9) & (x * similarity <= x[at] + 1e-9)
                near = waiting & (fits(total) | fits(size))
                if not near.any():
                    continue
                mine = slice(bounds[at], bounds[at + 1])
                own[gram[mine]] = weight[mine]
                rows = np.flatnonzero(near[text]) if near.sum() * 4 > len(docs) else np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in np.flatnonzero(near)])
                common = own[gram[rows]]
                shared = np.bincount(text[rows], np.minimum(weight[rows], common), len(docs))
                both = np.bincount(text[rows[common > 0]], minlength=len(docs))
                own[gram[mine]] = 0
                alike = lambda part, x: part >= similarity * (x + x[at] - part) - 1e-9
                found = np.flatnonzero(near & (alike(shared, total) | alike(both, size)))
                links += [(at, i) for i in found]
                waiting[found] = False
                reached += found.tolist()
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": docs.take(pa.array(a)), "b": docs.take(pa.array(b))})

    return run


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    result has one row per input row: ``doc_id``, ``digest`` (:func:`text_digest`),
    ``kept``, true for one document of each group, and ``group_id``, the smallest
    id among the documents that a chain of pairs of at least ``similarity``,
    weighted or plain, connects with it, itself included. Texts without words, null ones too, are
    similar to none. Rows with one id and one text are one document; an id with
    several texts, or a null one, links nothing. A null id comes first.
    An empty table gives none.
    """
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        text_digest(F.col("text")).alias("digest"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    known, weights = frequent_words(docs)
    folder = run_folder(spark, "near-duplicates")
    docs.mapInArrow(bucket_keys(known, weights), "doc long, digest binary, keys array<long>").write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys").where("size(keys) > 0")
    texts = keys.groupBy("digest").agg(F.min("doc").alias("doc"), F.first("keys").alias("keys"), F.count("*").alias("copies"))
    buckets = texts.select("digest", "doc", F.explode("keys").alias("key"))
    marks = [F.bit_xor(F.xxhash64("digest", F.lit(i))).alias(f"mark{i}") for i in range(2)]
    full = buckets.groupBy("key").agg(F.count("*").alias("n"), *marks).where("n > 1")
    full = full.groupBy("n", "mark0", "mark1").agg(F.min("key").alias("key")).select("key", "n")
    blocks = F.ceil(F.col("n") / GROUP).cast("int")
    block = F.pmod(F.xxhash64("digest"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    members = (
        buckets.join(full, "key").select("digest", "doc", "key", block.alias("block"), other.alias("other"))
        .select("digest", "doc", F.struct("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).alias("task"))
        .groupBy("digest", "doc").agg(F.collect_list("task").alias("tasks"))
    )
    links = (
        docs.join(members, ["doc", "digest"]).dropDuplicates(["doc", "digest"])
        .select("doc", "digest", "text", F.explode("tasks").alias("task"))
        .groupBy("task").applyInArrow(link(known, weights, similarity), "a struct<doc: long, digest: binary>, b struct<doc: long, digest: binary>")
    )
    groups = components(links).select(F.col("node.digest").alias("digest"), "root")
    firsts = texts.select("digest", "copies", F.struct("doc", "digest").alias("own")).join(groups, "digest", "left")
    firsts.select("digest", "copies", F.coalesce("root", "own").alias("first")).write.parquet(f"{folder}/firsts")
    rows = join_by_size(keys.select("doc", "digest"), spark.read.parquet(f"{folder}/firsts"), "digest", "copies", keys.count()).drop("copies")
    alone = spark.read.parquet(f"{folder}/keys").where("size(keys) = 0").select("doc", "digest", F.struct("doc", "digest").alias("first"))
    rows = rows.select(alone.columns).unionByName(alone)
    first, own_id = F.col("first"), lambda c: F.when(c != -(2**63), c)
    return rows.select(
        own_id(F.col("doc")).alias("doc_id"), "digest", own_id(first["doc"]).alias("group_id"),
        ((first["doc"] == F.col("doc")) & (first["digest"] == F.col("digest"))).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "group_id", "kept")
