"""Physical plans: filters reach the scan, threshold rules need no shuffle or Python,
top-k limits before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointstream.functions.points import above
from pointstream.operators import latency
from pointstream.operators.filters import band_outliers, route, subscription_filter
from pointstream.plans.classifier_tasks import band_classifier, point_data
from pointstream.sources.tables import read_table


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_band_rule_is_pushed_to_the_scan(spark, small):
    p = plan(band_classifier(read_table(spark, small, "sensor_points")))
    assert "PushedFilters" in p and "LessThan(temperature,20.0)" in p and "EqualTo(db,datain)" in p
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_routing_reads_once_without_shuffle(spark, small):
    points = point_data(read_table(spark, small, "sensor_points"))
    p = plan(route(points, {"a": above("temperature", 25.0), "b": above("humidity", 25.0)}))
    assert p.count("FileScan") == 1 and "Exchange" not in p


def test_points_are_not_shuffled_for_a_short_rule_list(spark, small):
    p = plan(subscription_filter(read_table(spark, small, "sensor_points"), read_table(spark, small, "db_filters")))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p and "ShuffledHashJoin" not in p


def test_column_pruning(spark, small):
    p = plan(band_outliers(read_table(spark, small, "sensor_points")).select("seq"))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "humidity" not in read_schema and "temperature" in read_schema


def test_top_k_limits_each_group_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(latency.top_k(df, ["g"], [F.col("v").desc()], 10))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in p
