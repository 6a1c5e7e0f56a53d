"""Compact, mergeable sketches for estimating cumulative distinct members without a rescan.

Uses HyperLogLog (Flajolet et al., 2007). A member present in two sketches is counted only once in
their union.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    year,
)

from cohortlake.functions.aggregates import distinct_sketch
from cohortlake.operators.cohorts import filter_valid_memberships
from cohortlake.sources.scratch import new_scratch_path
from cohortlake.sources.tables import read_table

_SCHEMA = "country string, anio int, sketch binary, delivery_no int"


def write_sketches(members_df: DataFrame, location: str) -> None:
    """Write one sketch per delivery, country and year, preserving other delivery partitions."""
    valid_df = filter_valid_memberships(members_df)
    sketches_df = valid_df.groupBy(
        "delivery_no", "country", year("joined").alias("anio")
    ).agg(distinct_sketch("member_id").alias("sketch"))
    writer = sketches_df.write.option("partitionOverwriteMode", "DYNAMIC")
    writer.parquet(location, mode="overwrite", partitionBy="delivery_no")


def members_so_far(spark: SparkSession, location: str) -> DataFrame:
    """Estimate cumulative members by year, per country and overall, from the stored sketches."""
    sketches_df = spark.read.schema(_SCHEMA).parquet(location)
    yearly_df = sketches_df.groupingSets(
        [["country", "anio"], ["anio"]], "country", "anio"
    ).agg(
        when(grouping("country") == 1, "all").otherwise("country").alias("scope"),
        hll_union_agg("sketch").alias("sketch"),
    )
    cumulative_window = Window.partitionBy("scope", "country").orderBy("anio")
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window))
    return yearly_df.select(
        "scope", "country", "anio", estimate.alias("members_so_far")
    )


def approx_cumulative_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write member sketches and estimate cumulative counts using only the stored sketches."""
    location = new_scratch_path(spark, "sketches")
    write_sketches(read_table(spark, data_dir, "members"), location)
    return members_so_far(spark, location)
