"""Feature frames, the one-hot vocabulary and vocabulary indices.

The vocabulary is the sorted set of ``Template=value`` tokens seen in the
training rows; a token's index is its rank in byte order. It is a table
(:func:`token_dictionary`), ranked by range partitions and their counts, so it
has no size limit. Models that keep one weight for each token on the driver
collect it (:class:`Vocabulary`).

Rows are encoded as sorted index arrays. Each distinct combination of feature
values is encoded once, and a single join gives every row its indices; a token
unseen in training adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.operators.ids import dense_row_ids
from demandgrid.operators.weather import with_hourly_rain

#: Largest vocabulary collected to the driver; far above any grid-bounded vocabulary.
MAX_VOCABULARY = 1_000_000


def feature_frame(
    panel: DataFrame,
    templates,
    hourly: DataFrame | None = None,
    daily: DataFrame | None = None,
    cluster_col: str | None = None,
) -> DataFrame:
    """Panel rows with one string column per template, weather joined only if needed."""
    templates = list(templates)
    df = panel
    rain = daily_bucket = cluster = None
    if FT.NEEDS_HOURLY_RAIN & set(templates):
        if hourly is None:
            raise ValueError("hourly weather is needed for the rain templates")
        df = with_hourly_rain(df, hourly)
        rain = F.col("rain_bucket")
    if FT.NEEDS_DAILY_RAIN & set(templates):
        from demandgrid.operators.weather import with_daily_weather

        if daily is None:
            raise ValueError("daily weather is needed for the daily rain template")
        df = with_daily_weather(df, daily)
        daily_bucket = F.col("daily_rain_bucket")
    if FT.CLUSTER in templates:
        if cluster_col is None:
            raise ValueError("a cluster column is needed for the cluster template")
        cluster = F.col(cluster_col)
    cols = FT.template_columns(F.col("zone_id"), F.col("start_datetime"), rain, daily_bucket, cluster)
    return df.select(
        "id", "start_datetime", "zone_id", "num_pickups", *[cols[t].alias(t) for t in templates]
    )


@dataclass
class Vocabulary:
    """Sorted one-hot tokens of a set of templates."""

    templates: tuple
    tokens: list

    @property
    def size(self) -> int:
        return len(self.tokens)

    def index_of(self) -> dict:
        return {t: i for i, t in enumerate(self.tokens)}

    def frame(self, spark: SparkSession) -> DataFrame:
        """(token, index) rows."""
        return spark.createDataFrame(list(zip(self.tokens, range(len(self.tokens)))), "token string, index int")

    def template_values(self, template: str) -> list:
        """(value, index) pairs of one template's tokens."""
        prefix = f"{template}="
        return [(t[len(prefix):], i) for i, t in enumerate(self.tokens) if t.startswith(prefix)]

    def lookup_frame(self, spark: SparkSession, values=None, value_type: str = "int") -> DataFrame:
        """(template, value, entry) for every token, built in one transfer.

        ``entry`` is the token's index, or ``values[index]`` when given.
        """
        rows = []
        for i, tok in enumerate(self.tokens):
            name, _, value = tok.partition("=")
            rows.append((name, value, i if values is None else float(values[i])))
        return spark.createDataFrame(rows, f"template string, value string, entry {value_type}")


def fit_vocabulary(train_features: DataFrame, templates) -> Vocabulary:
    """Distinct tokens of the training rows, in byte order."""
    templates = tuple(templates)
    distinct = (
        train_features.select(F.explode(FT.tokens(templates)).alias("token"))
        .distinct()
        .orderBy("token")
    )
    tokens = [r.token for r in distinct.limit(MAX_VOCABULARY + 1).collect()]
    if len(tokens) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary exceeds {MAX_VOCABULARY} tokens")
    return Vocabulary(templates, tokens)


def token_dictionary(train_features: DataFrame, templates) -> DataFrame:
    """(token, index) of every distinct token of the training rows; indices count from 0 in byte order."""
    tokens = train_features.select(F.explode(FT.tokens(tuple(templates))).alias("token")).distinct()
    return dense_row_ids(tokens, ["token"], "rank").select("token", (F.col("rank") - 1).cast("int").alias("index"))


def encode_rows(features: DataFrame, templates, dictionary: DataFrame, out: str = "indices") -> DataFrame:
    """Add the ascending indices of each row's tokens that ``dictionary`` holds."""
    templates = tuple(templates)
    rows = features.withColumn("_values", F.struct(*templates))  # as one key, null equals null
    parts = rows.select("_values").distinct().select("_values", "_values.*").select("_values", F.explode(FT.tokens(templates)).alias("token"))
    coded = parts.join(dictionary, "token").groupBy("_values").agg(F.array_sort(F.collect_list("index")).alias(out))
    return rows.join(coded, "_values", "left").withColumn(out, F.coalesce(out, F.array().cast("array<int>"))).drop("_values")


def with_indices(features: DataFrame, vocab: Vocabulary, out: str = "indices") -> DataFrame:
    """Add the ascending vocabulary indices of each row's tokens."""
    return encode_rows(features, vocab.templates, vocab.frame(features.sparkSession), out)
