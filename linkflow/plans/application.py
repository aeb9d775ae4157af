"""The whole application in one run: from a trajectory log to the answers.

The log is sent to a topic; three streaming queries read it there, for an
archive of messages, for finalized statistics and for a running table of them;
and the three questions are asked of the two collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.operators import ranking
from linkflow.plans import stored
from linkflow.plans.feed import publish_feed
from linkflow.plans.live import run_live_pipeline
from linkflow.session import work_folder
from linkflow.sources import topic
from linkflow.sources.stores import Store, link_stat_documents, position_documents
from linkflow.sources.tables import read_table

_ANSWER = {
    "query": "string", "rank": "int", "time": "timestamp", "link": "string",
    "vspeed": "double", "vcount": "bigint", "name": "string", "max_distance": "bigint",
}


def answers(spark: SparkSession, archive: Store, stats: Store, lo: str, hi: str, routes: int = 10) -> DataFrame:
    """All three questions about one time range: a row for each result, ranked within its query."""
    asked = {
        "least_traffic": (stored.stored_least_traffic(spark, stats, lo, hi), ranking.fewest_reports_order(), 1),
        "highest_speed": (stored.stored_highest_speed(spark, stats, lo, hi), ranking.highest_speed_order(), 1),
        "longest_routes": (stored.stored_longest_routes(spark, archive, lo, hi, routes), ranking.longest_routes_order(), routes),
    }
    shaped = []
    for query, (best, order, k) in asked.items():
        rows = ranking.ranked(best, order, k).withColumn("query", F.lit(query))
        shaped.append(rows.select(*((F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _ANSWER.items())))
    return shaped[0].unionByName(shaped[1]).unionByName(shaped[2])


def feed_to_answers(
    spark: SparkSession, tables_dir: str, lo: str = "2024-06-26 08:00:00", hi: str = "2024-06-26 08:30:00"
) -> DataFrame:
    """Send the trajectory log to a new topic, stream it into two collections and ask them all three questions."""
    location = topic.record_folder(work_folder(spark, "topic"))
    publish_feed(spark, read_table(spark, tables_dir, "trajectories"), location)
    archive, stats = position_documents(work_folder(spark, "archive")), link_stat_documents(work_folder(spark, "stats"))
    run_live_pipeline(
        spark, location, archive, stats, work_folder(spark, "checkpoints"),
        running_path=work_folder(spark, "running"), trigger={"availableNow": True},
    )
    return answers(spark, archive, stats, lo, hi)
