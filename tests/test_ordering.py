"""Global positions and running sums without a single-task window, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pelican.operators.ordering import with_position, with_running_sums


def test_positions_follow_the_global_order(spark):
    rng = random.Random(3)
    # Many repeated keys and exact copies, spread over many partitions.
    rows = [(rng.randint(0, 30), rng.choice("abc")) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, s string").repartition(7)
    got = with_position(df, [F.col("k").desc(), F.col("s")], name="pos", partitions=11).collect()
    assert sorted(r.pos for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.pos)
    keys = [(-r.k, r.s) for r in ordered]
    assert keys == sorted(keys)


def test_running_sums_and_next_values(spark):
    rows = [(i, i % 3, (i * 7) % 5) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "score int, a int, b int").repartition(5)
    got = with_running_sums(df, [F.col("score").desc()], {"a": "cum_a", "b": "cum_b"}, name="i",
                            partitions=9, include_next=["a"]).collect()
    ordered = sorted(rows, key=lambda r: -r[0])
    by_score = {r.score: r for r in got}
    cum_a = cum_b = 0
    for i, (score, a, b) in enumerate(ordered):
        cum_a += a
        cum_b += b
        r = by_score[score]
        assert (r.i, r.cum_a, r.cum_b) == (i + 1, cum_a, cum_b)
        nxt = ordered[i + 1][1] if i + 1 < len(ordered) else None
        assert r.next_a == nxt
