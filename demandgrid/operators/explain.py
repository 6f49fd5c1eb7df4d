"""Explaining a fitted linear model: weights, extremes and per-template contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.functions.calendar import hour_start
from demandgrid.models.linear import INTERCEPT, LinearModel

# Stacking order of templates in a contribution chart; other templates follow by name.
STACK_FIRST = (FT.ZONE, FT.WEEKDAY, FT.HOUR, FT.ZONE_HOUR)


def zone_part(token: F.Column) -> F.Column:
    """The zone of a zone-bearing token (``Zone=15102``, ``Zone_HourOfDay=15102_09``), else null."""
    name = F.substring_index(token, "=", 1)
    value = F.substring_index(token, "=", -1)
    return F.when(
        (name == FT.ZONE) | name.startswith(FT.ZONE + "_"), F.substring_index(value, "_", 1)
    )


def feature_weights(model: LinearModel, spark, zone_id: int | None = None) -> DataFrame:
    """(token, index, weight) for every token plus the intercept (index -1).

    With ``zone_id`` only tokens whose zone part equals it exactly are kept.
    """
    df = model.weights_frame(spark)
    if zone_id is not None:
        df = df.where(zone_part(F.col("token")) == F.lit(str(int(zone_id))))
    return df


def extreme_weights(weights: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` lowest and ``n`` highest token weights, each token once.

    Ties break by token text. ``rank`` orders the result by weight, then token.
    Both lists are top-k selections, so no full sort of the weights runs.
    """
    tokens = weights.where(F.col("token") != INTERCEPT).select("token", "weight")
    low = tokens.orderBy(F.col("weight").asc(), F.col("token").asc()).limit(n)
    high = tokens.orderBy(F.col("weight").desc(), F.col("token").asc()).limit(n)
    both = low.unionByName(high).distinct()
    order = Window.orderBy(F.col("weight").asc(), F.col("token").asc())
    # At most 2n rows reach this window.
    return both.select(F.row_number().over(order).cast("int").alias("rank"), "token", "weight")


def hour_grid(spark, zone_ids, start: str, hours: int) -> DataFrame:
    """(zone_id, start_datetime) for each zone and each of ``hours`` hours from ``start``."""
    base = F.to_timestamp_ntz(F.lit(start))
    return spark.range(hours).select(
        hour_start(base + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("start_datetime"),
        F.explode(F.array(*[F.lit(int(z)) for z in zone_ids])).alias("zone_id"),
    )


def weight_contributions(grid: DataFrame, weights: DataFrame, templates=FT.CALENDAR_TEMPLATES) -> DataFrame:
    """Per (zone, hour, template): the token and the weight it adds (0 if unseen).

    The intercept is not a row; intercept plus the contributions of a
    (zone, hour) is the model's unfloored prediction there.
    """
    cols = FT.template_columns(F.col("zone_id"), F.col("start_datetime"))
    entries = F.array(
        *[F.struct(F.lit(t).alias("template"), F.concat(F.lit(f"{t}="), cols[t]).alias("token")) for t in templates]
    )
    long = grid.select("zone_id", "start_datetime", F.explode(entries).alias("e")).select(
        "zone_id", "start_datetime", "e.template", "e.token"
    )
    w = weights.where(F.col("token") != INTERCEPT).select("token", F.col("weight").alias("_w"))
    return long.join(F.broadcast(w), "token", "left").select(
        "zone_id", "start_datetime", "template", "token", F.coalesce(F.col("_w"), F.lit(0.0)).alias("contribution")
    )


def stacked_contributions(contributions: DataFrame) -> DataFrame:
    """Running positive and negative sums of contributions in stacking order."""
    known = F.create_map(*[x for i, t in enumerate(STACK_FIRST) for x in (F.lit(t), F.lit(i))])
    first = F.element_at(known, F.col("template"))
    ranked = contributions.withColumn("_first", F.coalesce(first, F.lit(len(STACK_FIRST))))
    order = Window.partitionBy("zone_id", "start_datetime").orderBy("_first", "template")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = F.col("contribution")
    return ranked.select(
        "zone_id",
        "start_datetime",
        "template",
        F.row_number().over(order).cast("int").alias("stack_order"),
        c,
        F.sum(F.greatest(c, F.lit(0.0))).over(upto).alias("cum_positive"),
        F.sum(F.least(c, F.lit(0.0))).over(upto).alias("cum_negative"),
    )
