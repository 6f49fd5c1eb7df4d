"""Mixing sources to target weights.

Sources share the corpus's words by weight, up to a number of whole passes
over each. A source's documents are taken in complete epochs first. The rest
of its target is drawn without replacement by the method of Efraimidis and
Spirakis: each document gets an exponential key with its quality as the rate,
and the smallest keys are taken until the words run out. The key comes from a
hash of the document, so a rerun draws the same ones.

Only ids, sizes and keys are shuffled. The running sums within a source are
taken in ranges of the key, first over the ranges and then inside them, so a
large source is not summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.session import run_folder

#: Weights of the sources in order of name, repeating; the most passes over a source.
WEIGHTS, PASSES = (1, 2, 3), 3
#: Documents whose running sum is taken in one window, on average.
RANGE = 2_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Rate at which a document is drawn: the share of its characters that are not markup signs, squared."""
    plain = 1 - F.try_divide(F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^~_=]")), F.length(text))
    return F.coalesce(F.greatest(plain * plain, F.lit(0.01)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """(source, source_size) with ``target``, the words to take from each source.

    Each source gets the same level times its weight, unless that exceeds
    ``passes`` times its size. In order of size by weight, the capped sources
    come first, so the level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    shared = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * passes)
        .withColumn("level", left / shared)
        .withColumn("free", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(whole)["level"])
        .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))))
        .select("source", "source_size", "target")
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``text``; other columns are
    ignored. The result has one row per input row: ``doc_id``, ``size`` (words),
    ``source``, ``source_size``, ``target`` and ``times``, at most ``passes``.
    Rows with a null source form a source of their own, the last by name. Texts
    without words have size 0; they are taken as often as complete epochs are.
    Equal rows are drawn one by one. An empty table gives none.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mixing")
    # A uniform number from the document's hash, and its exponential key -ln(u) / quality.
    uniform = (F.pmod(F.xxhash64("doc_id", "source", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(uniform) / quality(F.col("text"))).alias("key")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes.select("source", "source_size"), weights, passes)
    plan = targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select("t.*", "n")
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "name")

    # exp(-key) falls as the key grows and spreads over 0 to 1, so equal parts of it are ranges of the key.
    part = F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n") / RANGE))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("part", part)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("name"), F.col("part").alias("range"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    drawn = rows.join(parts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("range")))
    # The last document is taken if most of it fits.
    fits = F.col("base") + F.sum("size").over(inside) - F.col("size") / 2 < F.col("rest")
    times = F.col("epochs") + (fits & (F.col("size") > 0)).cast("int")
    return drawn.select("doc_id", "size", "source", "source_size", "target", times.alias("times"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
