"""Many time ranges at once against each range on its own.  The rows are made up for the tests."""

import datetime as dt
import random


from linkflow.operators.first_visits import links_in_ranges
from linkflow.operators.nested_ranges import best_in_ranges

DAY = dt.datetime(2024, 6, 26)


def ranges_of(draw, n, span):
    at = lambda: DAY + dt.timedelta(microseconds=draw.choice([1, 500_000, 1_000_000]) * draw.randrange(span))
    rows = [(i, at(), at()) for i in range(n)]
    return rows + [(n, None, at()), (n + 1, at(), None), (n + 2, DAY, DAY), (n + 3, DAY - dt.timedelta(days=900), DAY + dt.timedelta(days=900))]


def test_best_rows_of_ranges(spark):
    draw = random.Random(3)
    rows = [(DAY + dt.timedelta(microseconds=draw.choice([1, 250_000, 1_000_000]) * draw.randrange(9000)), draw.randrange(500)) for _ in range(1500)]
    ranges = ranges_of(draw, 1000, 9000)
    got = best_in_ranges(
        spark.createDataFrame([*rows, (None, -1)], "time timestamp, score long"),
        spark.createDataFrame(ranges, "range_id long, lo timestamp, hi timestamp"),
        ["score"],
    )
    want = {i: [score for time, score in rows if lo < time < hi] for i, lo, hi in ranges if lo and hi}
    assert {row.range_id: row.score for row in got.collect()} == {i: min(scores) for i, scores in want.items() if scores}


def test_links_in_ranges(spark):
    draw = random.Random(5)
    rows = []
    for name in ["a", "b", None, "stands"]:
        second = 0
        for _ in range(250):
            second += draw.choice([0, 5, 5, 5, 40, 70, 4000] if name != "stands" else [5])
            rows.append((DAY + dt.timedelta(seconds=second), name, "x" if name == "stands" else draw.choice(["x", "x", "y", "z", None])))
    ranges = ranges_of(draw, 1000, 90_000)
    reports = spark.createDataFrame([*rows, *rows[:40], (None, "a", "w")], "time timestamp, name string, link string")
    got = links_in_ranges(reports, spark.createDataFrame(ranges, "range_id long, lo timestamp, hi timestamp"))
    want = {}
    for i, lo, hi in ranges:
        for time, name, link in rows:
            if lo and hi and lo <= time < hi:
                want.setdefault((i, name), set()).update([link] if link else [])
    assert {(row.range_id, row.name): row.max_distance for row in got.collect()} == {at: len(links) for at, links in want.items()}
