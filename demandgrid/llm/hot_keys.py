"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is looked up in place; there are fewer such keys than this.
SHARE = 1000


def join_by_size(rows: DataFrame, keys: DataFrame, on: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has each value of ``on`` once.

    Column ``size`` of ``keys`` says how many rows hold the key, of ``total`` in
    all. The few keys with a large share are broadcast, so that their rows stay
    where they are; only rows of smaller keys are shuffled.
    """
    often = F.col(size) * SHARE > total
    hot = F.broadcast(keys.where(often))
    return rows.join(hot, on).unionByName(rows.join(hot, on, "left_anti").join(keys.where(~often), on))
