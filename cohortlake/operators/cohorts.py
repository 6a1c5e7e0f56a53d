"""First-seen times per entity and place, and cohort counts per calendar period.

Both steps use map-side partial aggregation, so even a skewed place or entity shuffles at most
one row per group and task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, year

from cohortlake.functions.values import all_not_null

Exclusions = Mapping[str, Sequence[str]]

# The calendar columns that make up each period.
PERIOD_COLUMNS = {"year": ("anio",), "month": ("anio", "mes")}


def is_not_excluded(exclusions: Exclusions) -> Column:
    """Build a predicate for rows on no exclusion list. As with SQL's NOT IN, nulls are rejected."""
    conditions = (
        col(column).isNotNull() & ~col(column).isin(list(values))
        for column, values in exclusions.items()
    )
    return reduce(and_, conditions, lit(True))


def filter_valid_memberships(members: DataFrame) -> DataFrame:
    """Keep memberships with a non-null `member_id` and `joined`."""
    return members.where(all_not_null("member_id", "joined"))


def get_first_seen(
    df: DataFrame,
    place_cols: Sequence[str],
    entity_col: str = "member_id",
    time_col: str = "joined",
) -> DataFrame:
    """Return the earliest non-null time per place and entity. Null keys form their own groups."""
    return df.groupBy(*place_cols, entity_col).agg(F.min(time_col).alias(time_col))


def with_year_month(df: DataFrame, time_col: str = "joined") -> DataFrame:
    """Add the year and month of `time_col` as `anio` and `mes`."""
    return df.withColumns({"anio": year(time_col), "mes": month(time_col)})


def count_by_period(
    first_seen_df: DataFrame,
    place_cols: Sequence[str],
    count_col: str,
    entity_col: str = "member_id",
    time_col: str = "joined",
    period: str = "year",
) -> DataFrame:
    """Count the rows returned by `get_first_seen` per place and period.

    A null entity is not counted, but its period still appears. A null time yields a null period.
    """
    by_period = with_year_month(first_seen_df, time_col).groupBy(
        *place_cols, *PERIOD_COLUMNS[period]
    )
    return by_period.agg(count(entity_col).alias(count_col))


def cohort_counts(
    df: DataFrame,
    place_cols: Sequence[str],
    count_col: str,
    entity_col: str = "member_id",
    time_col: str = "joined",
    period: str = "year",
) -> DataFrame:
    """Count the entities that appear in each place for the first time, per year or month."""
    first_seen_df = get_first_seen(df, place_cols, entity_col, time_col)
    return count_by_period(
        first_seen_df, place_cols, count_col, entity_col, time_col, period
    )
