"""Tests that queries produce physical plans that scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    spark_partition_id,
)

from stakemap.operators.enrich import attach_locations
from stakemap.operators.joins import null_safe_join
from stakemap.queries.catalog import catalog
from stakemap.schemas import LOCATION_COLUMNS
from stakemap.sources.scratch import materialize, ensure_parallelism
from tests.support import settings, make_table

SMALL_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def plan_of(spark, awkward_dir, like_a_cluster, capsys):
    def explain(query):
        df = (
            catalog()[query].run(spark, awkward_dir)
            if isinstance(query, str)
            else query
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "rank_sectors",
        "headline_metrics",
        "city_map",
        "map_tile_totals",
        "resolve_coordinates",
        "fuzzy_location_match",
        "holding_files_audit",
        "format_metrics",
        "daily_sector_allocation",
        "positions_point_in_time",
        "portfolio_top_cities",
    ],
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_summary_column(plan_of, name):
    assert not re.search(
        "Python|Arrow|Cartesian|Broadcast|longbusinesssummary", plan_of(name)
    )


def test_top_cities_reads_four_columns_and_shuffles_once(plan_of):
    plan = plan_of("top_cities")
    assert (
        "ReadSchema: struct<city:string,state:string,country:string,marketcap:string>"
        in plan
    )
    assert "TakeOrderedAndProject(limit=20" in plan
    assert plan.count("Exchange") == 1


def test_drilldown_pushes_filter_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(symbol,", plan_of("company_drilldown")
    )


@pytest.mark.parametrize(
    "name", ["top_holdings_per_sector", "city_map", "portfolio_top_cities"]
)
def test_top_n_per_group_applies_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_filter_on_parsed_responses_does_not_reparse_json(plan_of):
    # Each body is parsed once as a variant, and again only if it has duplicate keys.
    plan = plan_of("city_current_weather")
    assert (plan.count("parseJson(concat"), plan.count("parseJson")) == (1, 2)


def test_location_join_splits_skewed_partition(spark, plan_of):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) city",
        "string(NULL) state",
        "'X' country",
        "xxhash64(id) h",
    )
    joined = attach_locations(df, df.where("city = '1'").withColumnRenamed("h", "lat"))
    result = joined.agg(count("lat"), count_if(col("h") != 0))
    with settings(spark, SMALL_TASK_SETTINGS):
        assert result.collect() == [(1, 300_000)]
    assert "skew=true" in plan_of(result)


@pytest.mark.parametrize("identity", ["row_id", "`ticker.no`"])
def test_location_join_distributes_skewed_city_across_tasks(
    spark, like_a_cluster, identity
):
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        f"id AS {identity}",
        "CASE WHEN id < 240000 THEN 'Crowded' WHEN id < 300000 THEN 'Uncached' "
        "WHEN id >= 360000 THEN string(id) END AS city",
        "string(NULL) AS state",
        "'X' AS country",
    )
    cities = ["Crowded", "Crowded", None, "360000", "Unheld"]
    cache = make_table(
        spark,
        "city string, state string, country string, lat double",
        [(city, None, "X", float(lat)) for lat, city in enumerate(cities)],
    )
    no_coalesce_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_settings):
        joined = attach_locations(df.withColumn("tags", expr("map('a', 1)")), cache)
        joined = materialize(
            joined.drop("tags").withColumn("task", spark_partition_id())
        )
    assert joined.groupBy("task").count().agg(F.max("count")).first()[0] < 240_000

    actual = joined.drop("task")
    expected = null_safe_join(df, cache, LOCATION_COLUMNS, "left")
    assert actual.dtypes == expected.dtypes
    assert actual.count() == 640_000 and expected.exceptAll(actual).isEmpty()


def test_small_cache_is_broadcast_without_counting_or_shuffling_holdings(
    spark, plan_of
):
    df = spark.range(10**9).selectExpr(
        "string(id) city", "string(NULL) state", "'X' country"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = plan_of(attach_locations(df, df.limit(3).withColumn("lat", lit(1.0))))
    assert "BroadcastHashJoin" in plan and not re.search(
        "hashpartitioning|Aggregate", plan
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
    result = (
        joined.groupBy("key").agg(max_by("count", "payload").alias("n")).where("n > 1")
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        assert result.collect() == [(0, 100_000)]
    assert "skew=true" in plan_of(result)


def test_scan_is_repartitioned_only_with_fewer_files_than_cores(spark, folder, plan_of):
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in (1, num_cores):
        spark.range(0, 1000, numPartitions=num_files).write.parquet(
            f"{folder}/{num_files}"
        )
        plan = plan_of(ensure_parallelism(spark.read.parquet(f"{folder}/{num_files}")))
        assert ("Exchange" in plan) == (num_files < num_cores)


def test_partition_count_scales_with_scan_size(spark, plan_of):
    num_cores = spark.sparkContext.defaultParallelism
    for megabytes_per_core, tasks_per_core in ((10, 1), (100, 7)):
        df = spark.range(
            0, num_cores * megabytes_per_core * 2**20 // 8, numPartitions=2
        )
        assert f"RoundRobinPartitioning({num_cores * tasks_per_core})" in plan_of(
            ensure_parallelism(df)
        )
