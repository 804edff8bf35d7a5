"""Physical plans: filters reach the scan, only needed columns are read, the zone
lookup is broadcast, and default paths run without Python evaluation."""

import contextlib
import io

from meterline.plans import retrieval, trip_reports


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_day_filter_is_pushed_and_zones_broadcast(spark, sf001):
    text = plan_text(trip_reports.top_pickup_zone(spark, sf001))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in text
    assert "BroadcastHashJoin" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(trip_reports.short_trip_count(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("fare_amount" not in s for s in schemas)
    assert any("lpep_pickup_datetime" in s and "trip_distance" in s for s in schemas)


def test_year_count_prunes_by_pickup_range(spark, sf001):
    text = plan_text(trip_reports.yellow_year_count(spark, sf001, 2024))
    assert "PushedFilters: [Or(Or(And(GreaterThanOrEqual(tpep_pickup_datetime" in text


def test_retrieval_stays_in_the_jvm(spark, sf001):
    text = plan_text(retrieval.retrieve_top_k(spark, sf001))
    assert "Python" not in text
    assert "Window" in text


def test_broadcast_only_below_the_bound(spark):
    from meterline.operators.broadcast import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(100000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in plan_text(facts.join(broadcast_if_small(small, 100), "k"))
        assert "BroadcastHashJoin" not in plan_text(facts.join(broadcast_if_small(big, 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_spread_leaves_well_split_inputs_alone(spark):
    from meterline.operators.parallelism import spread

    target = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, target * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    assert spread(narrow).rdd.getNumPartitions() == target
