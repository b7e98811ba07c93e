"""Exact quantiles of a large column without gathering it in one place.

Spark's exact ``percentile`` aggregate merges every distinct value into one
task.  Here the order statistics needed for each probability are found by
repeated bracketing: an approximate quantile sketch proposes a value range
around the wanted rank, one distributed count checks that the range really
holds that rank, and only the rows inside the range are kept for the next
round.  Each round shrinks the candidates by a constant factor, so only a
bounded number of values (``max_local``) is ever brought to the driver.

Quantiles use linear interpolation between order statistics at position
``p * (n - 1)`` (the pandas / NumPy default).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_at(vals: DataFrame, n: int, rank: int, max_local: int, rel_err: float) -> float:
    """Value at a 0-based rank of the column ``v`` of ``vals`` (``n`` rows).

    Each round settles the copies of the smallest and the largest value by
    counting them, and then narrows the range between them.  So values with
    very many copies neither stop the search nor reach the driver.
    """
    while n > max_local:
        low, high = vals.agg(F.min("v"), F.max("v")).first()
        at_low, at_high = vals.agg(F.count_if(F.col("v") == low), F.count_if(F.col("v") == high)).first()
        if rank < at_low:
            return float(low)
        if rank >= n - at_high:
            return float(high)
        vals, n, rank = vals.filter((F.col("v") > low) & (F.col("v") < high)), n - at_low - at_high, rank - at_low
        share = rank / max(n - 1, 1)
        a, b = vals.approxQuantile("v", [max(0.0, share - 4 * rel_err), min(1.0, share + 4 * rel_err)], rel_err)
        below, upto = vals.agg(F.count_if(F.col("v") < a), F.count_if(F.col("v") <= b)).first()
        if below <= rank < upto:
            vals, n, rank = vals.filter(F.col("v").between(a, b)), upto - below, rank - below
    return sorted(r[0] for r in vals.collect())[rank]


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: list[float],
    max_local: int = 100_000,
    rel_err: float = 1e-3,
) -> list[float | None]:
    """Exact interpolated quantiles of the non-null values of ``column``.

    Returns one value per probability, or ``None`` for all of them when the
    column has no non-null value.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = vals.count()
        if n == 0:
            return [None for _ in probs]
        out: list[float | None] = []
        for p in probs:
            pos = p * (n - 1)
            lo, hi = math.floor(pos), min(math.ceil(pos), n - 1)
            below = _value_at(vals, n, lo, max_local, rel_err)
            above = _value_at(vals, n, hi, max_local, rel_err) if hi != lo else below
            out.append(below + (above - below) * (pos - lo))
        return out
    finally:
        vals.unpersist()
