"""Fast approximations that complement the exact counts, using bounded-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, hll_sketch_estimate, percentile_approx, year

from cohortlake.functions.aggregates import distinct_sketch
from cohortlake.operators.cohorts import filter_valid_memberships, get_first_seen
from cohortlake.places import CITY
from cohortlake.sources.tables import read_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_active_members(
    members_df: DataFrame, place_cols: Sequence[str]
) -> DataFrame:
    """Return the exact row count and approximate distinct member count per place and join year.

    Only one sketch per place, year and task is shuffled, instead of every member.
    """
    return members_df.groupBy(*place_cols, year("joined").alias("anio")).agg(
        count("*").alias("join_rows"),
        hll_sketch_estimate(distinct_sketch("member_id")).alias("active_members"),
    )


def estimate_first_join_quantiles(
    members_df: DataFrame, place_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each place's exact member count and one column per approximate first-join quantile."""
    join_times = percentile_approx(
        "joined", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (join_times[i].alias(name) for i, name in enumerate(quantiles))
    by_place = get_first_seen(filter_valid_memberships(members_df), place_cols).groupBy(
        *place_cols
    )
    return by_place.agg(count("*").alias("member_count"), *quantile_cols)


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct members who joined any group per city and year."""
    return estimate_active_members(read_table(spark, data_dir, "members"), CITY)


def approx_first_join_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of first join time per city."""
    return estimate_first_join_quantiles(
        read_table(spark, data_dir, "members"), CITY, QUANTILES
    )
