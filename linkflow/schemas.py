"""Declared schemas of the records the library reads and writes.

Nothing is inferred: every reader applies one of these, so a scan reads only
the columns a job needs and a type drift in the data fails loudly instead of
silently changing a plan.
"""

from pyspark.sql import types as T

# One position report as the topic carries it and the archive stores it.
# ``t`` stays text after decoding: the message carries it as a JSON number and
# the archive keeps its decimal text.
POSITION_FIELDS = ["time", "link", "name", "dn", "orig", "dest", "t", "x", "s", "v"]

POSITION = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# The archive as stored: a document id plus the ten position fields.
ARCHIVED_POSITION = T.StructType([T.StructField("_id", T.StringType())] + POSITION.fields)

# A trajectory log row (the simulator's CSV, typed).  ``_c0`` is the log's
# unnamed index column.
TRAJECTORY_FIELDS = ["name", "dn", "orig", "dest", "t", "link", "x", "s", "v"]

TRAJECTORY = T.StructType(
    [
        T.StructField("_c0", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# A message as the feed sends it: the trajectory fields with numbers kept as
# numbers (so ``t`` is a double) plus the slot time.
FEED_MESSAGE = T.StructType(
    [T.StructField("time", T.TimestampType())]
    + [f for f in TRAJECTORY.fields if f.name != "_c0"]
)

# A record of the position topic.  Kafka's own column names are mapped onto
# these at the edge (partition -> msg_partition, offset -> msg_offset,
# timestamp -> msg_ts).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# A finalized link statistic: one (time, link) group.
LINK_STAT = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("vcount", T.LongType()),
    ]
)

# A statistic of a link that is much slower than usual.
SLOW_LINK = T.StructType(LINK_STAT.fields + [T.StructField("usual_speed", T.DoubleType())])

# A finalized link statistic as a document, named after its slot and link.
LINK_STAT_DOCUMENT = T.StructType([T.StructField("_id", T.StringType())] + LINK_STAT.fields)

# Number of distinct links a vehicle was reported on.
ROUTE_LENGTH = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("max_distance", T.LongType()),
    ]
)

# A query request typed at the menu.
RANGE_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("choice", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("high", T.StringType()),
    ]
)

# The shared ``events`` table, read as trajectories by the events adapter.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

# A position archived together with the topic it came from (pattern subscriptions).
TOPIC_POSITION = T.StructType([T.StructField("topic", T.StringType())] + POSITION.fields)

# A record set aside because its value could not be read in full.
REJECTED_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The fields link statistics need; decoding only these skips the rest of each message.
STAT_INPUT = T.StructType([POSITION[name] for name in ("time", "link", "name", "v")])

# Only the event time of a message.
EVENT_TIME = T.StructType([POSITION["time"]])
