"""Global order statistics without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers instead range-partition the rows on a total order,
materialise that layout in the checkpoint folder (range boundaries are
sampled, so they must not be recomputed), count rows per partition, and add
each partition's offset from a table with one row per partition.  Work stays
spread over all partitions however many rows share a value, because the sort
key always ends with a unique column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .numeric import EXACT

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def positioned(df: DataFrame, order: list[Column], position: str = "position",
               running: dict[str, str] | None = None) -> DataFrame:
    """Add the 1-based ``position`` of each row in the order ``order``.

    ``order`` must be a total order (end it with a unique key).  ``running``
    maps a numeric column to the name of its inclusive running total in that
    order; totals are exact decimal sums returned as doubles.
    """
    checkpoint_dir(df.sparkSession)
    running = running or {}
    laid_out = df.orderBy(*order).checkpoint(eager=True)
    tagged = (laid_out
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    part_aggs = [F.count(F.lit(1)).alias("_n")]
    part_aggs += [F.sum(F.col(c).cast(EXACT)).alias(f"_s_{c}") for c in running]
    # One row per partition: the broadcast side is bounded by the partition count.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").agg(*part_aggs)
    offsets = offsets.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0).cast(EXACT)).alias(f"_o_{c}")
          for c in running])
    out = tagged.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(position, F.col("_off") + F.col("_local") + 1)
    if running:
        within = (Window.partitionBy("_pid").orderBy("_local")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for c, name in running.items():
            out = out.withColumn(
                name, (F.col(f"_o_{c}") + F.sum(F.col(c).cast(EXACT)).over(within)).cast("double"))
    drop = ["_mid", "_pid", "_local", "_off"] + [f"_o_{c}" for c in running]
    return out.drop(*drop)


def ntile_of(position: str, n_rows: int, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from the 1-based ``position`` column among ``n_rows`` rows.

    Tiles hold consecutive rows, sizes differ by at most one, and the first
    ``n_rows mod tiles`` tiles take the extra row.
    """
    q, r = divmod(n_rows, tiles)
    big = r * (q + 1)
    first = F.expr(f"(`{position}` - 1) div {q + 1}") + 1
    if q == 0:
        return first.cast("int")
    rest = F.expr(f"(`{position}` - 1 - {big}) div {q}") + 1 + r
    return F.when(F.col(position) <= big, first).otherwise(rest).cast("int")


def rank_quintile(position: str, n_rows: int, bins: int = 5) -> Column:
    """Score of an ordinal rank cut into ``bins`` equal-width rank bins.

    ``max(1, ceil(bins * (r - 1) / (N - 1)))`` for 1-based rank r of N, and 1
    when N is 1: the binning of ranks into equal-width intervals, where the
    spare rows go to the middle bins rather than the first.
    """
    if n_rows <= 1:
        return F.lit(1).cast("int")
    d = n_rows - 1
    score = F.expr(f"({bins} * (`{position}` - 1) + {d - 1}) div {d}")
    return F.greatest(F.lit(1), score).cast("int")


def kth_values(df: DataFrame, value: str, tiebreak: str, ks: list[int]) -> dict[int, object]:
    """Exact 0-based order statistics of ``value`` for the ranks in ``ks``."""
    wanted = sorted(set(ks))
    if not wanted:
        return {}
    pos = positioned(df.select(value, tiebreak), [F.col(value).asc(), F.col(tiebreak).asc()])
    rows = pos.filter(F.col("position").isin([k + 1 for k in wanted])).select("position", value).collect()
    return {int(r["position"]) - 1: r[value] for r in rows}


def kth_values_by_count(df: DataFrame, value: str, ks: list[int]) -> dict[int, object]:
    """Order statistics of a column with few distinct values (days, counts).

    Only the histogram of distinct values reaches the driver; its size is the
    number of distinct values, not the number of rows.
    """
    hist = (df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(value).collect())
    out, seen, i = {}, 0, 0
    for k in sorted(set(ks)):
        while i < len(hist) and seen + hist[i]["n"] <= k:
            seen += hist[i]["n"]
            i += 1
        if i < len(hist):
            out[k] = hist[i][value]
    return out


def quantile_positions(n_rows: int, p) -> tuple[int, int]:
    """Zero-based floor and ceiling of the interpolation position (N-1)p.

    ``p`` is a ``fractions.Fraction`` so the position is exact.
    """
    num = (n_rows - 1) * p.numerator
    return num // p.denominator, -((-num) // p.denominator)
