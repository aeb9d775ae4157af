"""Questions over the position archive.

The archive holds one document per decoded message.  From it come the link
statistics (mean speed and report count per exact time slot and link) and
the three questions about a time range: the statistic with the least
traffic, the one with the highest mean speed, and the vehicles that used the
most distinct links.  Ranges default to the morning peak of the query day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.operators import metrics, ranking
from linkflow.operators.ranges import in_half_open_range, in_open_range
from linkflow.session import pin_utc, work_folder
from linkflow.sources.stores import read_archive_documents
from linkflow.sources.tables import read_table, table_path

# Default range of the questions: the morning peak of 2024-06-26, UTC.
PEAK_LO = "2024-06-26 08:45:00"
PEAK_HI = "2024-06-26 11:30:00"


def archive_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten position fields of every archived document, read with the declared schema."""
    pin_utc(spark)
    return read_archive_documents(spark, table_path(tables_dir, "archived_positions"))


def has_fields() -> Column:
    """Whether a document has any position field; malformed messages leave documents without one."""
    return F.coalesce(*(F.col(c).cast("string") for c in schemas.POSITION_FIELDS)).isNotNull()


def compact_archive(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The archive written anew without copies and without documents that have no field.

    Documents are copies if they agree in all ten position fields, nulls and
    NaN included; the one with the smallest ``_id`` stays.  Copies are combined
    before the shuffle.  The new table goes to ``output``, which must not exist
    yet, or to a fresh folder; the old one stays as it is.
    """
    pin_utc(spark)
    documents = read_table(spark, tables_dir, "archived_positions").where(has_fields())
    kept = documents.groupBy(*schemas.POSITION_FIELDS).agg(F.min("_id").alias("_id"))
    output = output or work_folder(spark, "compacted")
    kept.select(*schemas.ARCHIVED_POSITION.fieldNames()).write.parquet(output)
    return spark.read.schema(schemas.ARCHIVED_POSITION).parquet(output)


def archive_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed and report count per exact (time, link) over the whole archive."""
    return metrics.link_stats(archive_positions(spark, tables_dir))


def stats_in_range(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI
) -> DataFrame:
    """Link statistics strictly inside (lo, hi); the filter on the grouping key reaches the scan."""
    return in_open_range(archive_link_stats(spark, tables_dir), lo, hi)


def positions_in_range(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI
) -> DataFrame:
    """Archived documents with lo <= time < hi, all columns unchanged."""
    pin_utc(spark)
    return in_half_open_range(read_table(spark, tables_dir, "archived_positions"), lo, hi)


def archive_route_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links per vehicle over the whole archive."""
    return metrics.route_lengths(archive_positions(spark, tables_dir))


def least_traffic(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI
) -> DataFrame:
    """The statistic with the fewest reports strictly inside (lo, hi)."""
    return ranking.least_traffic(stats_in_range(spark, tables_dir, lo, hi), 1)


def highest_speed(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI
) -> DataFrame:
    """The statistic with the highest mean speed strictly inside (lo, hi)."""
    return ranking.highest_speed(stats_in_range(spark, tables_dir, lo, hi), 1)


def longest_routes(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 10
) -> DataFrame:
    """The k vehicles with the most distinct links in [lo, hi)."""
    rows = in_half_open_range(archive_positions(spark, tables_dir), lo, hi)
    return ranking.longest_routes(metrics.route_lengths(rows), k)


def highest_speed_top_k(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 5
) -> DataFrame:
    """The k fastest statistics strictly inside (lo, hi), ranked."""
    stats = stats_in_range(spark, tables_dir, lo, hi).where(ranking.has_speed(F.col("vspeed")))
    return ranking.ranked(stats, ranking.highest_speed_order(), k)


def least_traffic_top_k(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 5
) -> DataFrame:
    """The k statistics with the fewest reports strictly inside (lo, hi), ranked."""
    return ranking.ranked(stats_in_range(spark, tables_dir, lo, hi), ranking.fewest_reports_order(), k)


def approx_route_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct links per vehicle, from one bounded HLL sketch per vehicle."""
    return metrics.approx_route_lengths(archive_positions(spark, tables_dir))


def approx_longest_routes(
    spark: SparkSession, tables_dir: str, lo: str = PEAK_LO, hi: str = PEAK_HI, k: int = 10
) -> DataFrame:
    """About the k vehicles with the most distinct links in [lo, hi), by estimated counts."""
    rows = in_half_open_range(archive_positions(spark, tables_dir), lo, hi)
    return ranking.longest_routes(
        metrics.approx_route_lengths(rows), k, count_col="max_distance_est"
    )


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive scanned with its declared schema; the store's document id is not returned."""
    return archive_positions(spark, tables_dir).select(*schemas.POSITION_FIELDS)


# DuckDB SQL stating the same answers over the tables registered as views.
_PEAK = (
    "time > TIMESTAMPTZ '2024-06-26 08:45:00+00' AND time < TIMESTAMPTZ '2024-06-26 11:30:00+00'"
)
_PEAK_HALF_OPEN = (
    "time >= TIMESTAMPTZ '2024-06-26 08:45:00+00' AND time < TIMESTAMPTZ '2024-06-26 11:30:00+00'"
)
_STATS = (
    "SELECT time, link, avg(v) AS vspeed, count(name) AS vcount "
    "FROM archived_positions GROUP BY time, link"
)

LINK_STATS_SQL = _STATS
STATS_IN_RANGE_SQL = f"SELECT * FROM ({_STATS}) WHERE {_PEAK}"
POSITIONS_IN_RANGE_SQL = f"SELECT * FROM archived_positions WHERE {_PEAK_HALF_OPEN}"
ROUTE_LENGTHS_SQL = (
    "SELECT name, count(DISTINCT link) AS max_distance FROM archived_positions GROUP BY name"
)
LEAST_TRAFFIC_SQL = (
    f"SELECT * FROM ({_STATS}) WHERE {_PEAK} ORDER BY vcount, time, link NULLS LAST LIMIT 1"
)
HIGHEST_SPEED_SQL = (
    f"SELECT * FROM ({_STATS}) WHERE {_PEAK} AND vspeed IS NOT NULL AND NOT isnan(vspeed) "
    "ORDER BY vspeed DESC, time, link NULLS LAST LIMIT 1"
)
LONGEST_ROUTES_SQL = (
    "SELECT name, count(DISTINCT link) AS max_distance FROM archived_positions "
    f"WHERE {_PEAK_HALF_OPEN} GROUP BY name ORDER BY max_distance DESC, name NULLS FIRST LIMIT 10"
)
HIGHEST_SPEED_TOP_K_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY vspeed DESC, time, link NULLS LAST) AS INTEGER) "
    f"AS rank, time, link, vspeed, vcount FROM ({_STATS}) WHERE {_PEAK} "
    "AND vspeed IS NOT NULL AND NOT isnan(vspeed) QUALIFY rank <= 5"
)
LEAST_TRAFFIC_TOP_K_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY vcount, time, link NULLS LAST) AS INTEGER) "
    f"AS rank, time, link, vspeed, vcount FROM ({_STATS}) WHERE {_PEAK} QUALIFY rank <= 5"
)
READ_ARCHIVE_SQL = (
    "SELECT time, link, name, dn, orig, dest, t, x, s, v FROM archived_positions"
)
COMPACT_ARCHIVE_SQL = (
    "SELECT min(_id) AS _id, time, link, name, dn, orig, dest, t, x, s, v FROM archived_positions "
    "WHERE NOT (time IS NULL AND link IS NULL AND name IS NULL AND dn IS NULL AND orig IS NULL AND dest IS NULL "
    "AND t IS NULL AND x IS NULL AND s IS NULL AND v IS NULL) GROUP BY time, link, name, dn, orig, dest, t, x, s, v"
)
