"""Sufficient statistics of one-hot rows, grouped by feature pattern.

Rows with the same set of vocabulary indices are interchangeable for any model
that is linear in one-hot features: only their count, label sum and label
sum of squares matter. Spark groups the rows by index array (a partial
aggregate runs before the shuffle), and the driver receives one row per
distinct pattern. The number of patterns is bounded by the grid and the
calendar (zones x weekdays x hours x rain buckets), not by the data size,
and is checked.

Patterns are held as a dense index matrix with one column per template plus
one for the intercept; slots of tokens missing from the vocabulary point to a
padding weight that is always 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of distinct patterns collected to the driver.
MAX_PATTERNS = 2_000_000


class TooManyPatterns(ValueError):
    """The patterns do not fit the driver."""


@dataclass
class Patterns:
    """Distinct index patterns with row counts and label sums.

    ``idx`` has shape (P, k + 1): k token slots and the intercept slot.
    Slot values: 0..V-1 tokens, V intercept, V + 1 padding.
    """

    idx: np.ndarray
    count: np.ndarray
    sum_y: np.ndarray
    sum_y2: np.ndarray
    size: int
    groups: np.ndarray | None = None

    @property
    def width(self) -> int:
        """Length of a weight vector: V tokens, the intercept and the padding slot."""
        return self.size + 2

    @property
    def rows(self) -> float:
        return float(self.count.sum())

    def subset(self, mask: np.ndarray) -> "Patterns":
        return Patterns(
            self.idx[mask], self.count[mask], self.sum_y[mask], self.sum_y2[mask], self.size,
            None if self.groups is None else self.groups[mask],
        )

    def predict(self, w: np.ndarray) -> np.ndarray:
        """Unfloored prediction of every pattern."""
        return w[self.idx].sum(axis=1)

    def sse(self, w: np.ndarray) -> float:
        """Sum of squared errors of weights ``w`` over all rows."""
        p = self.predict(w)
        return float(np.sum(self.count * p * p - 2.0 * p * self.sum_y + self.sum_y2))

    def sst(self) -> float:
        """Total sum of squares of the labels around their mean."""
        n = self.rows
        if n == 0:
            return 0.0
        return float(max(self.sum_y2.sum() - self.sum_y.sum() ** 2 / n, 0.0))

    def r2(self, w: np.ndarray) -> float:
        """1 - SSE/SST; with SST = 0, 1 for a perfect fit and 0 otherwise."""
        sse, sst = self.sse(w), self.sst()
        if sst <= 1e-12 * max(1.0, float(self.sum_y2.sum())):
            return 1.0 if sse <= 1e-9 * max(1.0, float(self.sum_y2.sum())) else 0.0
        return 1.0 - sse / sst


def collect_patterns(
    rows: DataFrame,
    size: int,
    width: int,
    indices: str = "indices",
    label: str = "num_pickups",
    group: str | None = None,
    limit: int = MAX_PATTERNS,
) -> Patterns:
    """Group ``rows`` by their index array (and ``group``) and collect the stats.

    ``width`` is the number of token slots per row; shorter arrays (tokens
    unseen in the vocabulary) are padded. More than ``limit`` patterns raise
    :class:`TooManyPatterns`.
    """
    y = F.col(label).cast("double")
    keys = [indices] + ([group] if group else [])
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")
    )
    collected = agg.limit(limit + 1).toPandas()
    if len(collected) > limit:
        raise TooManyPatterns(f"more than {limit} distinct feature patterns")
    pad = size + 1
    idx = np.full((len(collected), width + 1), pad, dtype=np.int64)
    for r, arr in enumerate(collected[indices]):
        a = np.asarray(arr, dtype=np.int64)
        idx[r, : len(a)] = a
    idx[:, width] = size
    return Patterns(
        idx=idx,
        count=collected["n"].to_numpy(dtype=np.float64),
        sum_y=collected["sy"].to_numpy(dtype=np.float64),
        sum_y2=collected["syy"].to_numpy(dtype=np.float64),
        size=size,
        groups=None if group is None else collected[group].to_numpy(),
    )
