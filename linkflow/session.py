"""Session-level helpers: the time zone jobs run in and where they keep state.

Stored times are UTC instants.  Job entry points pin the session time zone to
UTC so that shown and collected times read as UTC; the operators themselves
never depend on the session zone.

Streaming checkpoints, staged chunks and written tables live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The library reads that
setting from the session.  Only a local session without it gets a private
folder, so tests and laptops work out of the box; a cluster session without it
is an error, because a machine-local folder would not survive the loss of an
executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Show and collect times in UTC, the zone of every stored time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def _context(spark: SparkSession):
    """The classic SparkContext, or None on a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = _context(spark)
    root = (sc.getCheckpointDir() if sc else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) so streaming state survives executor loss"
            )
        root = tempfile.mkdtemp(prefix="linkflow-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
