"""Property tests: slot laws and message round trips on generated rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.functions import codec
from linkflow.functions.slots import slot_start

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.one_of(st.none(), st.text(max_size=12))
reals = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
elapsed = st.one_of(st.none(), st.floats(min_value=-10, max_value=20_000, allow_nan=False))


@SETTINGS
@given(st.lists(st.floats(min_value=0.001, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([1, 5, 60, 3600]))
def test_slot_holds_t(spark, ts, width):
    df = spark.createDataFrame([(t,) for t in ts], "t double")
    for row in df.select("t", slot_start(F.col("t"), width).alias("slot")).collect():
        assert row.slot % width == 0
        assert row.slot < row.t <= row.slot + width


@SETTINGS
@given(st.lists(st.tuples(texts, st.one_of(st.none(), st.integers(-5, 50)), texts, texts,
                          elapsed, texts, reals, reals, reals), min_size=1, max_size=25))
def test_decoding_undoes_encoding(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.TRAJECTORY).withColumn(
        "time", F.timestamp_seconds(F.lit(1719388800) + F.col("_c0"))
    )
    encoded = df.select("_c0", codec.encode_messages(df).alias("value"))
    decoded = {
        r._c0: r for r in codec.decode_messages(encoded, keep=["_c0"], flag_col="bad").collect()
    }
    source = {r._c0: r for r in df.collect()}
    for key, want in source.items():
        got = decoded[key]
        assert not got.bad
        for field in ("name", "dn", "orig", "dest", "link", "time"):
            assert getattr(got, field) == getattr(want, field), field
        for field in ("x", "s", "v"):
            a, b = getattr(got, field), getattr(want, field)
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b
        assert (got.t is None and want.t is None) or float(got.t) == want.t


def test_partitioning_changes_nothing(spark):
    from linkflow.operators import metrics
    from linkflow.plans import archive
    from tests.conftest import tables

    positions = archive.archive_positions(spark, tables("odd"))
    base = metrics.link_stats(positions)
    for n in (1, 3, 17):
        shuffled = metrics.link_stats(positions.repartition(n, "name"))
        assert base.select("time", "link", "vcount").exceptAll(
            shuffled.select("time", "link", "vcount")
        ).count() == 0
        assert metrics.route_lengths(positions.repartition(n)).exceptAll(
            metrics.route_lengths(positions)
        ).count() == 0
