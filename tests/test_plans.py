"""Physical plans: pushed filters, pruned columns, distributed top-k, no Python in the hot path."""

import contextlib
import io

import pytest

from linkflow.plans import archive, events, menu, trajectories
from tests.conftest import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_range_reaches_the_scan(spark):
    text = formatted(archive.stats_in_range(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time," in text
    assert "ReadSchema: struct<time:timestamp,link:string,name:string,v:double>" in text


def test_questions_use_distributed_top_k(spark):
    folder = tables("sf0.001")
    for df in (
        archive.highest_speed(spark, folder),
        archive.least_traffic(spark, folder),
        archive.longest_routes(spark, folder),
        events.events_highest_speed(spark, folder),
    ):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_route_scan_reads_three_columns(spark):
    text = formatted(archive.longest_routes(spark, tables("sf0.001")))
    assert "ReadSchema: struct<time:timestamp,link:string,name:string>" in text


def test_menu_ranks_with_partial_group_limit(spark):
    text = formatted(menu.answer_menu_requests(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text


@pytest.mark.parametrize(
    "job",
    [
        archive.archive_link_stats, menu.answer_menu_requests,
        trajectories.trajectory_link_stats, trajectories.message_roundtrip, trajectories.feed_rejects,
        
        events.events_longest_routes, menu.parse_time_bounds,
    ],
)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_store_reads_prune_day_partitions(spark, tmp_path):
    from linkflow.plans import archive as archive_plans
    from linkflow.sources.stores import link_stats_store

    store = link_stats_store(str(tmp_path / "stats"))
    store.write_batch(archive_plans.archive_link_stats(spark, tables("sf0.001")), 0, "r")
    import glob

    import pyarrow as pa
    import pyarrow.parquet as pq

    files = glob.glob(str(tmp_path / "stats" / "**" / "*.parquet"), recursive=True)
    assert files and all(
        pq.read_schema(f).field("time").type == pa.timestamp("us", tz="UTC") for f in files
    )
    text = formatted(store.read(spark, "2024-06-26 08:45:00", "2024-06-26 11:30:00"))
    assert "PartitionFilters: [isnotnull(day" in text
    assert "GreaterThan(time," in text


def test_distinct_links_shuffle_on_pairs_first(spark):
    text = formatted(archive.archive_route_lengths(spark, tables("sf0.001")))
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert any("name" in line and "link" in line for line in exchanges)


def test_questions_from_the_statistics_store(spark, tmp_path):
    from linkflow.plans import stored
    from linkflow.sources.stores import link_stats_store

    folder = tables("odd")
    path = str(tmp_path / "stats")
    link_stats_store(path).write_batch(archive.archive_link_stats(spark, folder), 0, "r")
    for from_store, from_archive in (
        (stored.stored_least_traffic, archive.least_traffic),
        (stored.stored_highest_speed, archive.highest_speed),
    ):
        assert from_store(spark, path).collect() == from_archive(spark, folder).collect()
    assert "TakeOrderedAndProject" in plan_text(stored.stored_highest_speed(spark, path))

    from linkflow.sources.stores import position_archive

    archive_path = str(tmp_path / "archive")
    position_archive(archive_path).write_batch(archive.read_archive(spark, folder), 0, "r")
    assert (
        stored.stored_longest_routes(spark, archive_path).collect()
        == archive.longest_routes(spark, folder).collect()
    )


def test_late_rows_broadcast_only_the_chunk_marks(spark):
    from linkflow.plans import streams

    text = formatted(streams.late_rows(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
