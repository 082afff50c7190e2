"""Segment rules over all 125 score triples."""

from patronage.config import DEFAULT_SEGMENT_RULES
from patronage.operators.scoring import segment_of


def _first_rule(r, f, m):
    for _, seg, r0, r1, f0, f1, m0, m1 in sorted(DEFAULT_SEGMENT_RULES):
        if r0 <= r <= r1 and f0 <= f <= f1 and m0 <= m <= m1:
            return seg


def test_every_triple_takes_its_first_rule(spark):
    grid = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(grid, "r_score int, f_score int, m_score int")
    got = df.withColumn("s", segment_of(list(DEFAULT_SEGMENT_RULES))).collect()
    for row in got:
        assert row["s"] == _first_rule(row["r_score"], row["f_score"], row["m_score"])
    counts = {}
    for row in got:
        counts[row["s"]] = counts.get(row["s"], 0) + 1
    assert "Can't Lose Them" not in counts  # earlier rules take all of its cells
    assert counts["Champions"] == 20 and counts["Lost"] == 26


def test_rules_from_the_rule_table(spark, sf0001):
    from patronage.operators.scoring import load_rules
    rules = load_rules(spark.read.parquet(f"{sf0001}/segment_rules.parquet"))
    assert [r[1] for r in rules][0] == "Champions" and rules[-1][1] == "Lost"
    df = spark.createDataFrame([(3, 1, 1)], "r_score int, f_score int, m_score int")
    assert df.select(segment_of(rules).alias("s")).collect()[0]["s"] == "Lost"
