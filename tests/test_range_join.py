"""The bucketed range join: same pairs whether the ranges are broadcast or shuffled."""

import contextlib
import io

from pyspark.sql import functions as F

from linkflow.operators.range_join import join_time_ranges

BASE = 1_719_388_800  # 2024-06-26 08:00:00 UTC


def _facts(spark):
    # Made-up facts every 7 minutes over a day, one with no time, one on a range end.
    rows = [(i, BASE + i * 420) for i in range(206)] + [(900, None), (901, BASE + 3600)]
    return spark.createDataFrame(rows, "fact long, secs long").select(
        "fact", F.timestamp_seconds("secs").alias("time")
    )


def _ranges(spark):
    # Made-up ranges: ordinary, one-hour-exact, reversed, equal, open-ended and a full day.
    rows = [
        (1, BASE, BASE + 3600), (2, BASE + 3600, BASE + 7200), (3, BASE + 7200, BASE + 3600),
        (4, BASE + 600, BASE + 600), (5, None, BASE + 600), (6, BASE - 1, BASE + 86_400),
    ]
    return spark.createDataFrame(rows, "request_id long, lo_s long, hi_s long").select(
        "request_id",
        F.timestamp_seconds("lo_s").alias("lo"),
        F.timestamp_seconds("hi_s").alias("hi"),
    )


def _pairs(df):
    return sorted((r.request_id, r.fact) for r in df.select("request_id", "fact").collect())


def _brute(spark, include_lo):
    facts, ranges = _facts(spark).collect(), _ranges(spark).collect()
    out = []
    for r in ranges:
        for f in facts:
            if None in (r.lo, r.hi, f.time):
                continue
            if (r.lo <= f.time if include_lo else r.lo < f.time) and f.time < r.hi:
                out.append((r.request_id, f.fact))
    return sorted(out)


def _plan(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def test_broadcast_and_shuffled_joins_agree_with_brute_force(spark):
    for include_lo in (False, True):
        want = _brute(spark, include_lo)
        small = join_time_ranges(_facts(spark), _ranges(spark), include_lo=include_lo)
        large = join_time_ranges(
            _facts(spark), _ranges(spark), include_lo=include_lo, broadcast_limit=0
        )
        assert _pairs(small) == want
        assert _pairs(large) == want
    assert "BroadcastExchange" in _plan(small)
    assert "NestedLoop" not in _plan(large) and "NestedLoop" not in _plan(small)
