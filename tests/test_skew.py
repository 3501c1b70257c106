"""Check that results stay exact and partitions stay balanced when one hot key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows
from weighbridge.operators.joins import (
    lookup_join,
    sample_for_skew,
    get_skew_sample_size,
)
from weighbridge.operators.ordered import with_running_totals
from weighbridge.operators.series import filter_group_max, with_differences

N_ROWS = 9000


@pytest.fixture(params=["'hot'", "NULL"])
def rows(spark, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(N_ROWS).selectExpr(
        "id",
        f"if(id % 3 = 0, {request.param}, string(id % 700)) AS g",
        "id % 2 AS t",
        "pmod(xxhash64(id), 100) AS x",
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_balanced_partitions(df):
    sizes = [
        row[1]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 0.25 * sum(sizes)


def test_skew_sample_is_bounded_and_independent_of_partitioning(spark, at_scale, rows):
    sample = sample_for_skew(rows, ["g", "id"], ()).collect()
    assert (
        0.9 * get_skew_sample_size(spark) < len(sample) <= get_skew_sample_size(spark)
    )
    assert_rows(sample_for_skew(rows.repartition(5), ["g", "id"], ()), sample)


def test_lookup_join(either_scale, rows):
    joined = lookup_join(
        rows, rows.groupBy("g").agg(F.sum("x").alias("total")), ["g"], spread_by=["id"]
    )
    assert_rows(
        joined,
        rows.withColumn("total", F.sum("x").over(Window.partitionBy("g"))).collect(),
    )
    assert_balanced_partitions(joined)


def test_filter_group_max_when_half_of_hot_key_rows_tie(either_scale, rows):
    result = filter_group_max(rows, ["g"], "t", spread_by=["id"])
    ranked = rows.withColumn(
        "rank", F.rank().over(Window.partitionBy("g").orderBy(F.desc("t")))
    )
    assert_rows(result, ranked.filter("rank = 1").drop("rank").collect())
    assert_balanced_partitions(result)


def test_differences_are_exact_across_partition_boundaries(at_scale, rows):
    rows = rows.withColumn("x", F.nullif("x", F.col("x") - F.col("x") % 5))
    diffs = with_differences(rows, ["g"], ["t", "id"], {"step": "x"})
    previous = F.lag("x", 1, 0).over(Window.partitionBy("g").orderBy("t", "id"))
    assert_rows(diffs, rows.withColumn("step", F.col("x") - previous).collect())
    assert_balanced_partitions(diffs)


def test_running_totals_are_exact_across_partition_boundaries(at_scale, rows):
    totals = with_running_totals(rows, ["g"], ["t", "id"], ["x"])
    window = Window.partitionBy("g")
    assert_rows(
        totals,
        rows.select(
            "*", F.sum("x").over(window.orderBy("t", "id")), F.sum("x").over(window)
        ).collect(),
    )
    assert_balanced_partitions(totals)
