"""The job catalogue and the command-line runner."""

import inspect

from linkflow.__main__ import main
from linkflow.plans.catalogue import JOBS
from linkflow.sources import topic
from linkflow.sources.stores import link_stats_store, position_archive
from tests.conftest import tables


def test_every_job_takes_spark_and_tables(spark):
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
        assert job.__doc__, name


def test_runner_writes_a_job_result(spark, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "highest_speed" in capsys.readouterr().out
    out = str(tmp_path / "answer")
    code = main(["longest_routes", tables("sf0.001"), "--param", "k=3", "--out", out])
    assert code == 0
    assert spark.read.parquet(out).count() == 3


def test_live_job_from_the_command_line(spark, tmp_path):
    location = topic.record_folder(str(tmp_path / "topic"))
    records = spark.read.parquet(f"{tables('sf0.001')}/position_messages.parquet")
    for at in range(6):
        topic.append_records(records.where(f"msg_offset % 6 = {at}").coalesce(1), location)
    paths = [text for name in ("archive", "stats", "checkpoints") for text in (f"--{name}", str(tmp_path / name))]
    assert main(["live", location.address, "subscribePattern", "vehicle_feed.*", *paths, "--folder", "--catch-up", "--at-most", "3"]) == 0
    assert position_archive(str(tmp_path / "archive")).read(spark).count() == records.count()
    assert link_stats_store(str(tmp_path / "stats")).read(spark).count() > 0
    # A folder for each trigger and day, and one for each trigger's records without a time.
    batches = {path.name for path in (tmp_path / "archive").glob("day=*/run=*/batch_id=*")}
    assert batches == {"batch_id=0", "batch_id=1"}
