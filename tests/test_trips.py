"""Trip reports on a hand-made log."""

import pytest

from linkflow import schemas
from linkflow.plans import trips

# (index, name, dn, orig, dest, t, link, x, s, v), made up for the test: vehicle 1
# waits, drives two links and arrives (its arrival row repeated); vehicle 2 uses
# padded and upper-case markers; vehicle 3 never arrives; one row has no name.
ROWS = [
    (0, "1", 1, "n0101", "n0103", 0.0, "at_origin", -1.0, -1.0, -1.0),
    (1, "1", 1, "n0101", "n0103", 2.5, "n0101-n0102", 3.0, -1.0, 8.0),
    (2, "1", 1, "n0101", "n0103", 5.0, "n0101-n0102", 30.0, -1.0, 9.0),
    (3, "1", 1, "n0101", "n0103", 7.5, "n0102-n0103", 10.0, -1.0, 7.0),
    (4, "1", 1, "n0101", "n0103", 10.0, "arrived", -1.0, -1.0, -1.0),
    (5, "1", 1, "n0101", "n0103", 10.0, "arrived", -1.0, -1.0, -1.0),
    (6, "2", 5, "n0201", "n0202", 2.5, " AT_ORIGIN", -1.0, -1.0, -1.0),
    (7, "2", 5, "n0201", "n0202", 5.0, "n0201-n0202", 1.0, -1.0, 4.0),
    (8, "2", 5, "n0201", "n0202", 12.5, "Arrived ", -1.0, -1.0, -1.0),
    (9, "3", 10, "n0301", "n0302", 40.0, "n0301-n0302", 5.0, -1.0, 2.0),
    (10, None, 1, "n0401", "n0402", 3.0, "n0401-n0402", 5.0, -1.0, 2.0),
]


@pytest.fixture()
def log_folder(spark, tmp_path):
    spark.createDataFrame(ROWS, schemas.TRAJECTORY).write.parquet(str(tmp_path / "trajectories.parquet"))
    return str(tmp_path)


def test_trip_times(spark, log_folder):
    got = {r.name: tuple(r)[1:] for r in trips.trip_times(spark, log_folder).collect()}
    assert got == {
        "1": ("n0101", "n0103", 2.5, 10.0, 7.5, 2),
        "2": ("n0201", "n0202", 5.0, 12.5, 7.5, 1),
        "3": ("n0301", "n0302", 40.0, None, None, 1),
        None: ("n0401", "n0402", 3.0, None, None, 1),
    }


def test_od_travel_times(spark, log_folder):
    got = sorted(tuple(r) for r in trips.od_travel_times(spark, log_folder).collect())
    assert got == [("n0101", "n0103", 1, 7.5, 7.5, 7.5), ("n0201", "n0202", 1, 7.5, 7.5, 7.5)]


def test_turning_movements(spark, log_folder):
    """The padded spelling is the same link, and spans of any length give the same passes."""
    want = [
        ("n0101-n0102", "n0102-n0103", 1, 5.0),
        ("n0102-n0103", "arrived", 1, 2.5),
        ("n0201-n0202", "arrived", 1, 7.5),
    ]
    for span in (1, 5, 600):
        assert sorted(tuple(r) for r in trips.turning_movements(spark, log_folder, span).collect()) == want
