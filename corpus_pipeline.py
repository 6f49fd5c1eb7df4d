"""From raw documents to token ids for training, in five stages.

    from corpus_pipeline import run
    run(spark, "/data/folder")

The folder holds ``documents.parquet`` and ``labels.parquet``. Each stage works
on all that the one before it kept, and writes its result to the shared work
folder. Byte-level BPE ranks come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm import byte_bpe, quality_rules
from demandgrid.llm.mixing import mix
from demandgrid.llm.near_duplicates import near_duplicates, text_digest
from demandgrid.llm.repeats import remove_repeats
from demandgrid.session import run_folder


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each document, and all columns but the text as one, so that no name is in the way."""
    others = [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from packed rows, some with new values."""
    value = lambda c: changed.get(c, F.col("text") if c == "text" else F.col("row").getField(c))
    return rows.select(*[value(c).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those without words, null texts too, go."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.keep_good(docs, labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Ids may be null or repeated: a document is an id with its text. Texts without
    words are no near-duplicates, so each of these stays; of equal rows one does.
    """
    others = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("other"), F.col("digest").alias("other_text"))
    same = F.col("doc_id").eqNullSafe(F.col("other")) & (text_digest(F.col("text")) == F.col("other_text"))
    return unpacked(packed(docs).join(others, same, "left_anti").dropDuplicates(["doc_id", "text"]), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the strings that repeat earlier ones; a character that was cut in two goes as well.

    Null texts stay null. A column ``n_chars`` follows the new text.
    """
    rows = packed(docs).withColumn("no_text", F.col("text").isNull())
    cut = remove_repeats(rows, whole=True).withColumn("text", F.when(~F.col("no_text"), F.col("kept").cast("string")))
    changed = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return unpacked(cut, docs, **changed)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; equal ones as often as they are taken on average.

    Texts without words, null ones too, are taken as often as their whole source.
    """
    mark = F.xxhash64("source", "text")
    times = mix(docs.select(F.struct("doc_id", mark.alias("mark")).alias("doc_id"), "source", "text"))
    times = times.groupBy(F.col("doc_id.doc_id").alias("taken"), "doc_id.mark").agg(F.round(F.avg("times")).cast("int").alias("times")).where("times > 0")
    own = F.xxhash64("row.source", "text")
    repeated = packed(docs).join(times, F.col("doc_id").eqNullSafe(F.col("taken")) & (own == F.col("mark")))
    return unpacked(repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))), docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gave back its text.

    The ids are stored before they are decoded, so that a task runs one Python worker, not two.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
    coded = byte_bpe.encode(docs.select("doc_id", "source", "text"), ranks)
    digest = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary"))
    folder = run_folder(spark, "token-ids")
    coded.select("doc_id", "source", "ids", digest.alias("digest")).write.parquet(folder)
    decoded = byte_bpe.decode(spark.read.parquet(folder), ranks)
    same = F.xxhash64("decoded") == F.col("digest")
    return decoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
