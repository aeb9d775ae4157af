"""Typed menu requests: parsing and answers."""

import datetime as dt
import unicodedata

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkflow.functions.typed_text import time_on_day
from linkflow.plans import archive, menu
from tests.conftest import tables


def typed_int(text):
    """Python's reading of typed integer text: sign, digits of any script, white space."""
    stripped = text.strip()
    body = stripped[1:] if stripped[:1] in "+-" else stripped
    if not body or not all(unicodedata.decimal(c, None) is not None for c in body):
        return None
    return int(stripped)


def typed_time(text):
    if text is None:
        return None
    parts = text.split(":")
    if len(parts) < 3:
        return None
    values = [typed_int(p) for p in parts[:3]]
    if any(v is None for v in values):
        return None
    h, m, s = values
    if not (0 <= h <= 23 and 0 <= m <= 59 and 0 <= s <= 59):
        return None
    return dt.datetime(2024, 6, 26, h, m, s)


def typed_query(choice):
    if choice is None:
        return None
    value = typed_int(choice)
    if value is None:
        return None
    return {1: menu.LEAST_TRAFFIC, 2: menu.HIGHEST_SPEED}.get(value, menu.LONGEST_ROUTES)


def _requests(scale):
    path = f"{tables(scale)}/range_requests.parquet"
    return duckdb.sql(f"SELECT request_id, choice, low, high FROM '{path}'").fetchall()


def test_bounds_match_python_reading(spark):
    got = {r.request_id: (r.low_ts, r.high_ts) for r in menu.parse_time_bounds(spark, tables("odd")).collect()}
    for rid, _, low, high in _requests("odd"):
        assert got[rid] == (typed_time(low), typed_time(high)), (rid, low, high)


def test_odd_time_texts(spark):
    # Typed bounds made up for the test, with the reading each must get.
    cases = {
        "7:35:0": dt.datetime(2024, 6, 26, 7, 35), " 08:00:00 ": dt.datetime(2024, 6, 26, 8),
        "08:00:00:30": dt.datetime(2024, 6, 26, 8), "23:59:59": dt.datetime(2024, 6, 26, 23, 59, 59),
        "０８:０５:００": dt.datetime(2024, 6, 26, 8, 5), "+8:-0:0": dt.datetime(2024, 6, 26, 8),
        "25:00:00": None, "10:61:00": None, "-1:00:00": None, "08:00": None, "noon": None,
        "": None, "8 :5: 9": dt.datetime(2024, 6, 26, 8, 5, 9), "1.5:00:00": None, "99999999999999999999:0:0": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r.text: r.ts for r in df.select("text", time_on_day(F.col("text"), "2024-06-26").alias("ts")).collect()}
    assert got == cases


def test_rejections_and_queries(spark):
    folder = tables("odd")
    parsed = {r.request_id: r.query for r in menu.parsed_requests(spark, folder).collect()}
    rejected = {r.request_id for r in menu.rejected_requests(spark, folder).collect()}
    for rid, choice, low, high in _requests("odd"):
        assert parsed[rid] == typed_query(choice), (rid, choice)
        bad = typed_query(choice) is None or typed_time(low) is None or typed_time(high) is None
        assert (rid in rejected) == bad


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_answers_equal_single_queries(spark, scale):
    folder = tables(scale)
    answers = menu.answer_menu_requests(spark, folder).collect()
    by_request = {}
    for row in answers:
        by_request.setdefault(row.request_id, []).append(row)
    run = {
        menu.LEAST_TRAFFIC: archive.least_traffic,
        menu.HIGHEST_SPEED: archive.highest_speed,
        menu.LONGEST_ROUTES: archive.longest_routes,
    }
    checked = 0
    for rid, choice, low, high in _requests(scale):
        query, lo, hi = typed_query(choice), typed_time(low), typed_time(high)
        got = sorted(by_request.get(rid, []), key=lambda r: r.rank)
        if query is None or lo is None or hi is None:
            assert not got
            continue
        want = run[query](spark, folder, lo, hi).collect()
        assert [r.rank for r in got] == list(range(1, len(want) + 1))
        assert all(r.query == query for r in got)
        if query == menu.LONGEST_ROUTES:
            assert [(r.name, r.max_distance) for r in got] == [tuple(w) for w in want], rid
        else:
            assert [(r.time, r.link, r.vcount) for r in got] == [(w.time, w.link, w.vcount) for w in want], rid
        checked += 1
    assert checked > 30


_part = st.one_of(
    st.integers(-3, 70).map(str),
    st.integers(0, 70).map(lambda n: "".join(chr(0xFF10 + int(d)) for d in str(n))),
    st.integers(0, 70).map(lambda n: "".join(chr(0x0660 + int(d)) for d in str(n))),
    st.sampled_from(["", " 7", "08 ", "+5", "1.5", "x", "007", "-0", "9" * 25]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(_part, min_size=1, max_size=5).map(":".join), min_size=1, max_size=30))
def test_typed_times_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.ts for r in df.select(time_on_day(F.col("text"), "2024-06-26").alias("ts")).collect()]
    assert got == [typed_time(t) for t in texts]
