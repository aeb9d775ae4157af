"""Reading a trajectory log written as CSV.

The simulator's CSV has a header whose first name is blank (the log index),
empty cells for nulls and ``NaN`` for missing numbers; its column order is not
fixed.  Spark binds a user schema to CSV columns by position, so the reader
takes every column as text under its header name and then applies the
declared types by name.  A quote within a quoted cell is doubled.  In a folder,
a file whose header differs from the first one's is an error and not misread.  ``try_cast`` keeps a stray cell from failing the
job under ANSI mode; white space and case are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow import schemas

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "nullValue": "",
    "nanValue": "NaN",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_trajectories(spark: SparkSession, path: str, keep_index: bool = False) -> DataFrame:
    """Trajectory rows typed as declared, bound by header name.

    The unnamed index column (which Spark calls ``_c0``) is dropped unless
    ``keep_index`` is set.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    as_text = T.StructType([T.StructField("" if name == "_c0" else name, T.StringType()) for name in header])
    raw = spark.read.options(**CSV_OPTIONS, enforceSchema="false").schema(as_text).csv(path).toDF(*header)
    present = set(raw.columns)
    missing = [f.name for f in schemas.TRAJECTORY.fields[1:] if f.name not in present]
    if missing:
        raise ValueError(f"trajectory CSV lacks columns {missing}; it has {sorted(present)}")
    fields = schemas.TRAJECTORY.fields if keep_index and "_c0" in present else schemas.TRAJECTORY.fields[1:]
    return raw.select(
        *[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in fields]
    )
