"""A small hand-made trajectory log through slots, horizon, statistics and the three questions."""

import math

import pytest

from linkflow import schemas
from linkflow.operators import metrics, prepare, ranking
from linkflow.operators.ranges import in_half_open_range, in_open_range

ANCHOR = "2024-06-26 10:00:00"
NAN = math.nan

# (index, name, dn, orig, dest, t, link, x, s, v); rows 7-10 are a stopped, a
# marker, a NaN-speed and a missing-speed report, made up for the test.
ROWS = [
    (0, "1", 5, "N1", "S1", 0.0, "L1", 0.0, -1.0, 10.0),
    (1, "1", 5, "N1", "S1", 5.0, "L1", 50.0, -1.0, 10.0),
    (2, "2", 5, "N1", "S1", 3.0, "L1", 20.0, 30.0, 20.0),
    (3, "2", 5, "N1", "S1", 5.0, "L1", 40.0, 10.0, 30.0),
    (4, "3", 5, "E1", "W1", 5.0, "L2", 25.0, -1.0, 60.0),
    (5, "1", 5, "N1", "S1", 6.0, "L2", 10.0, -1.0, 40.0),
    (6, "3", 5, "E1", "W1", 10.0, "L2", 75.0, 65.0, 50.0),
    (7, "2", 5, "N1", "S1", 10.0, "L3", 0.0, -1.0, 0.0),
    (8, "4", 5, "E1", "W1", 10.0, "L3", -1.0, -1.0, -1.0),
    (9, "5", 5, "E1", "W1", 10.0, "L3", 5.0, -1.0, NAN),
    (10, "6", 5, "E1", "W1", 10.0, "L3", 5.0, -1.0, None),
    (11, "1", 5, "N1", "S1", 15.0, "L3", 30.0, -1.0, 25.0),
    (12, "3", 5, "E1", "W1", 16.0, "L4", 5.0, -1.0, 70.0),
    (13, "2", 5, "N1", "S1", 120.0, "L4", 90.0, -1.0, 0.0),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, schemas.TRAJECTORY)


@pytest.fixture(scope="module")
def sent(log):
    return prepare.feed_rows(log, ANCHOR)


def t(s):
    return f"2024-06-26 10:00:{s:02d}"


def test_sent_rows_and_slots(sent):
    rows = {r._c0: (r.slot, str(r.time)) for r in sent.collect()}
    assert rows == {
        1: (0, t(0)), 2: (0, t(0)), 3: (0, t(0)), 4: (0, t(0)),
        5: (5, t(5)), 6: (5, t(5)), 11: (10, t(10)),
    }


def test_duration_and_rejects(log):
    assert prepare.duration(log).first()[:] == (120.0, 12)
    reasons = {r._c0: r.reason for r in prepare.feed_rejects(log).collect()}
    assert reasons == {
        0: "no_slot", 7: "not_moving", 8: "not_moving", 9: "not_moving",
        10: "not_moving", 12: "past_horizon", 13: "not_moving",
    }


def test_link_stats(sent):
    got = {(str(r.time), r.link): (r.vspeed, r.vcount) for r in metrics.link_stats(sent).collect()}
    assert got == {
        (t(0), "L1"): (20.0, 3), (t(0), "L2"): (60.0, 1),
        (t(5), "L2"): (45.0, 2), (t(10), "L3"): (25.0, 1),
    }


CASES = [
    (t(0), t(15), (t(10), "L3", 25.0, 1), (t(5), "L2", 45.0, 2), [("1", 3), ("2", 1), ("3", 1)]),
    (t(0), t(10), (t(5), "L2", 45.0, 2), (t(5), "L2", 45.0, 2), [("1", 2), ("2", 1), ("3", 1)]),
    (t(0), t(5), None, None, [("1", 1), ("2", 1), ("3", 1)]),
    (t(15), t(0), None, None, []),
    (t(5), t(5), None, None, []),
]


@pytest.mark.parametrize("lo,hi,q1,q2,q3", CASES)
def test_three_questions(sent, lo, hi, q1, q2, q3):
    stats = in_open_range(metrics.link_stats(sent), lo, hi)

    def one(df):
        rows = [(str(r.time), r.link, r.vspeed, r.vcount) for r in df.collect()]
        return rows[0] if rows else None

    assert one(ranking.least_traffic(stats)) == q1
    assert one(ranking.highest_speed(stats)) == q2
    routes = ranking.longest_routes(metrics.route_lengths(in_half_open_range(sent, lo, hi)))
    assert [tuple(r) for r in routes.collect()] == q3


def test_slot_laws(spark):
    from pyspark.sql import functions as F

    from linkflow.functions.slots import slot_start

    ts = [0.5, 2.5, 5.0, 5.0000001, 7.5, 10.0, 14399.9, 14400.0]
    df = spark.createDataFrame([(x,) for x in ts], "t double").select(
        "t", slot_start(F.col("t"), 5).alias("slot")
    )
    for row in df.collect():
        assert row.slot % 5 == 0
        assert row.slot < row.t <= row.slot + 5
