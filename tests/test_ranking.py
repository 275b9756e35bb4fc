"""Positions over range partitions whose bounds are sampled poorly."""

from __future__ import annotations

from quarry.operators.ranking import with_positions

SAMPLE = "spark.sql.execution.rangeExchange.sampleSizePerPartition"


def test_positions_have_no_gaps_or_repeats(spark):
    before = spark.conf.get(SAMPLE)
    spark.conf.set(SAMPLE, "1")
    try:
        rows = spark.range(0, 5000, 1, 8).selectExpr("id", "sha2(string(id), 256) name", "id % 7 extra")
        placed = with_positions(rows, ["name", "id"], partitions=8)
        found = sorted((r.position, r.name) for r in placed.select("position", "name").collect())
        assert [p for p, _ in found] == list(range(1, 5001))
        assert [n for _, n in found] == sorted(n for _, n in found)
        ranks = with_positions(rows, ["extra"], how="dense_rank", partitions=8)
        assert {(r.extra, r.position) for r in ranks.select("extra", "position").distinct().collect()} == {
            (k, k + 1) for k in range(7)}
    finally:
        spark.conf.set(SAMPLE, before)
