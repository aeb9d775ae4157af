"""Session helpers: the checkpoint folder and per-run work folders."""

from linkflow.functions.instants import epoch_micros, to_utc
from linkflow.session import checkpoint_root, pin_utc, work_folder


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_folder(spark, "topic"), work_folder(spark, "topic")
    assert a != b and a.startswith(root + "/topic-") and b.startswith(root + "/topic-")


def test_pin_utc(spark):
    pin_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_instants_read_text_as_utc():
    assert epoch_micros("1970-01-01 00:00:01") == 1_000_000
    assert epoch_micros("2024-06-26T10:00:00+02:00") == epoch_micros("2024-06-26 08:00:00")
    assert to_utc("2024-06-26 08:00:00.5").microsecond == 500_000
