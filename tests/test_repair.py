"""Completing and correcting the statistics store.  All rows written here by hand are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.functions import codec
from linkflow.operators.metrics import link_stats
from linkflow.plans import application
from linkflow.sources.stores import link_stat_documents, link_stats_store, position_documents
from linkflow.streaming import queries, repair
from tests.conftest import tables
from tests.test_streaming import BASE, _stream, _write_batches

INTERVAL = 240


def rows_of(df):
    """Rows as text with rounded speeds, in a fixed order."""
    return sorted(str(tuple(round(x, 6) if isinstance(x, float) else x for x in row)) for row in df.collect())


def test_a_corrected_store_equals_the_complete_statistics(spark, tmp_path):
    at = lambda day, minute: dt.datetime(2024, 6, day, 12, minute)
    store = link_stats_store(str(tmp_path / "stats"))
    table = lambda rows: spark.createDataFrame(rows, schemas.LINK_STAT)
    store.write_batch(table([(at(1, 0), "a", 3.0, 2), (at(1, 1), "a", 4.0, 1), (at(2, 0), "a", 5.0, 1)]), 0, "r1")
    store.write_batch(table([(at(1, 2), None, None, 1), (at(1, 3), "b", float("nan"), 1)]), 1, "r1")
    untouched = [name for name in spark.read.parquet(store.path).inputFiles() if "day=2024-06-02/" in name]
    complete = table(
        [
            (at(1, 0), "a", 3.5, 3), (at(1, 1), "a", 4.0, 1), (at(2, 0), "a", 5.0 + 1e-13, 1), (at(1, 2), None, 7.0, 2),
            (at(1, 3), "b", float("nan"), 1), (at(1, 4), None, None, 0), (at(3, 0), "c", 1.0, 1),
        ]
    )
    repair.correct_store(spark, store, complete)
    assert rows_of(store.read(spark)) == rows_of(complete)
    files = sorted(spark.read.parquet(store.path).inputFiles())
    assert untouched and set(untouched) <= set(files)
    repair.correct_store(spark, store, complete)
    assert sorted(spark.read.parquet(store.path).inputFiles()) == files
    more = complete.union(table([(at(1, 5), "d", 1.0, 1)]))
    repair.correct_store(spark, store, more)
    assert rows_of(store.read(spark)) == rows_of(more)


def test_the_state_of_running_statistics_is_their_last_table(spark, tmp_path):
    _write_batches(str(tmp_path / "in"))
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    q = queries.start_running_stats(_stream(spark, str(tmp_path / "in")), output, checkpoint, preview_rows=0, trigger={"availableNow": True})
    q.awaitTermination()
    last = rows_of(queries.latest_running_stats(spark, output))
    assert len(last) == 6 and rows_of(repair.stats_in_state(spark, checkpoint)) == last
    assert len(list((tmp_path / "out").glob("copy=*"))) == 2


def test_named_documents_are_stored_once(spark, tmp_path):
    sql = "SELECT '{0}' _id, TIMESTAMP '2024-06-26 {1}' time, '{2}' link, CAST(NULL AS DOUBLE) vspeed, 1L vcount"
    documents = link_stat_documents(str(tmp_path / "documents"))
    first = spark.sql(" UNION ALL ".join([sql.format("1/a", "09:59:55", "a"), sql.format("1/a", "09:59:55", "a"), sql.format("2/a", "10:00:00", "a")]))
    again = first.union(spark.sql(sql.format("3", "10:00:05", "b"))).union(spark.sql("SELECT 'none', NULL, 'c', 1D, 1L"))
    for batch_id, batch in enumerate([first, again, again, first.limit(0)]):
        documents.write_batch(batch, batch_id)
    assert sorted(row["_id"] for row in documents.read(spark).collect()) == ["1/a", "2/a", "3", "none"]
    assert [row["_id"] for row in documents.read(spark, "2024-06-26 09:59:55", "2024-06-26 10:00:05").collect()] == ["2/a"]


def test_names_are_looked_up_in_the_time_of_their_batch(spark, tmp_path):
    """Also where documents have no time of arrival, or come from a folder that doesn't store it."""
    fields = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in schemas.POSITION.fields)
    arrived = lambda name, time: spark.sql(f"SELECT '{name}' _id, {fields}, CAST({time} AS TIMESTAMP) msg_ts")
    documents = position_documents(str(tmp_path / "documents"))
    block = dt.datetime(2024, 6, 26, 10, tzinfo=dt.timezone.utc).timestamp() // 3600
    arrived("old", "NULL").drop("msg_ts").write.parquet(f"{documents.path}/block={block:.0f}")
    early, late, timeless = arrived("a", "'2024-06-26 10:00:00.000001'"), arrived("b", "'2024-06-26 10:20:00'"), arrived("none", "NULL")
    for batch_id, batch in enumerate([early, late, timeless]):
        documents.write_batch(batch.union(batch), batch_id)
    stored = spark.read.schema("_id string, msg_ts timestamp, block long").parquet(documents.path)
    compared = lambda batch: sorted(row["_id"] for row in stored.where(documents.filed_with(batch)).collect())
    assert compared(early) == ["a", "old"] and compared(late) == ["b", "old"] and compared(timeless) == ["none"]
    assert compared(early.union(timeless)) == ["a", "none", "old"]
    documents.write_batch(early.union(late).union(timeless).union(arrived("old", "'2024-06-26 10:59:59'")), 3)
    assert sorted(row["_id"] for row in documents.read(spark).collect()) == ["a", "b", "none", "old"]


def test_a_log_becomes_answers(spark):
    folder = tables("sf0.001")
    from linkflow.plans import trajectories

    lo, hi = "2024-06-26 08:00:00", "2024-06-26 08:30:00"
    got = application.feed_to_answers(spark, folder, lo, hi)
    sent = trajectories.trajectory_link_stats(spark, folder)
    final_mark = sent.agg(F.max("time")).first()[0] - dt.timedelta(seconds=5)
    final = [row for row in sent.collect() if BASE.replace(hour=8) < row.time <= final_mark]
    by_link = lambda row: (row.time, row.link is None, row.link or "")
    least, fastest = min(final, key=lambda r: (r.vcount, by_link(r))), min(final, key=lambda r: (-r.vspeed, by_link(r)))
    answer = {(row["query"], row["rank"]): row for row in got.collect()}
    assert tuple(answer["least_traffic", 1])[2:5] == tuple(least)[:3]
    assert (answer["highest_speed", 1].time, answer["highest_speed", 1].link) == (fastest.time, fastest.link)
    routes = trajectories.trajectory_longest_routes(spark, folder, lo=lo, hi=hi)
    assert [(row.name, row.max_distance) for _, row in sorted(answer.items()) if row.name] == [tuple(row) for row in routes.collect()]


def test_keys_and_types_of_messages(spark):
    texts = [
        '{"a":1,"b":1.0,"c":1e3,"d":NaN,"e":null,"f":[1],"g":{"x":1},"h":true,"i":"1","j":12345678901234567890123,"k":-0}',
        '{"a":1,"a":"x","a":2,"q\\u0041":-Infinity}', "{}", "[1]", '[{"a":1}]', '{"a":1} x', '{"a":1', "text", "", "null", None,
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    got = [r[0] and sorted(map(tuple, r[0])) for r in table.select(codec.top_level_types(F.col("t"))).collect()]
    assert got[0] == [
        ("a", "integer"), ("b", "number"), ("c", "number"), ("d", "number"), ("e", "null"), ("f", "array"), ("g", "object"),
        ("h", "boolean"), ("i", "string"), ("j", "integer"), ("k", "integer"),
    ]
    assert got[1] == [("a", "integer"), ("a", "string"), ("qA", "number")]
    assert got[2] == [] and got[3:] == [None] * 8
