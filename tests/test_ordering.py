"""Global positions, rank quintiles and tiles against plain computations."""

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.functions.ordering import (kth_values, kth_values_by_count, ntile_of, positioned,
                                          quantile_positions, rank_quintile)


def _sizes(values):
    out = {}
    for v in values:
        out[v] = out.get(v, 0) + 1
    return [out[k] for k in sorted(out)]


def test_rank_quintile_and_ntile_sizes(spark):
    for n, ranks, tiles in [(7, [2, 1, 1, 1, 2], [2, 2, 1, 1, 1]), (8, [2, 1, 2, 1, 2], [2, 2, 2, 1, 1]),
                            (9, [2, 2, 1, 2, 2], [2, 2, 2, 2, 1])]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "position")
        got = df.select(rank_quintile("position", n).alias("q"), ntile_of("position", n, 5).alias("t")).collect()
        assert _sizes([r["q"] for r in got]) == ranks
        assert _sizes([r["t"] for r in got]) == tiles


def test_rank_quintile_formula_matches_equal_width_rank_bins():
    for n in range(2, 400):
        for r in range(1, n + 1):
            expected = max(1, math.ceil(5 * (r - 1) / (n - 1)))
            assert expected == max(1, (5 * (r - 1) + n - 2) // (n - 1))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=60))
def test_positions_equal_row_number(spark, rows):
    data = [(i, v, w) for i, (v, w) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, v long, w long").repartition(3)
    got = positioned(df, [F.col("v").desc(), F.col("id").asc()], running={"w": "cum"})
    plain = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").desc(), "id"))) \
              .withColumn("c", F.sum("w").over(Window.orderBy(F.col("v").desc(), "id")
                                               .rowsBetween(Window.unboundedPreceding, 0)))
    a = sorted((r["id"], r["position"], r["cum"]) for r in got.collect())
    b = sorted((r["id"], r["rn"], float(r["c"])) for r in plain.collect())
    assert a == b


def test_order_statistics(spark):
    values = [5, 1, 1, 9, 3, 3, 3, 7, 2, 8, 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ks = list(range(len(values)))
    s = sorted(values)
    assert kth_values(df, "v", "id", ks) == {k: s[k] for k in ks}
    assert kth_values_by_count(df, "v", ks) == {k: s[k] for k in ks}
    assert quantile_positions(11, Fraction(33, 100)) == (3, 4)
    assert quantile_positions(101, Fraction(1, 4)) == (25, 25)
