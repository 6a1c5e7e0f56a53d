"""New member trends over time, grouped by any set of place columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from cohortlake.functions.values import all_not_null
from cohortlake.operators.cohorts import (
    Exclusions,
    cohort_counts,
    filter_valid_memberships,
    is_not_excluded,
)
from cohortlake.operators.joins import join_aggregate
from cohortlake.places import CITY, EXCLUDED_PLACES, FULL_PLACE
from cohortlake.sources.tables import read_table


def count_monthly_cohorts(members: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Count new members per place and month. `year_share` is null if the yearly total is zero."""
    monthly_counts = cohort_counts(members, place_cols, "count_member", period="month")
    year_total = F.sum("count_member").over(Window.partitionBy(*place_cols, "anio"))
    return monthly_counts.withColumn(
        "year_share", try_divide("count_member", year_total)
    )


def compute_growth_series(members: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Return one row per place and year, from its first cohort to the latest cohort of any place.

    `growth` is the year-over-year growth rate of new members, or null if the prior year had none.
    """
    counts = cohort_counts(filter_valid_memberships(members), place_cols, "cohort_size")
    cohorts = counts.withColumnRenamed("anio", "cohort_year")
    latest_year = cohorts.agg(F.max("cohort_year")).scalar()

    # Fill gaps by exploding each cohort into the years before the next, avoiding a calendar join.
    next_cohort_year = lead("cohort_year").over(
        Window.partitionBy(*place_cols).orderBy("cohort_year")
    )
    year_ranges = cohorts.withColumn(
        "until", coalesce(next_cohort_year - 1, latest_year)
    )
    gap_filled = year_ranges.withColumn(
        "anio", explode(sequence("cohort_year", "until"))
    )
    new_members = when(col("anio") == col("cohort_year"), col("cohort_size")).otherwise(
        0
    )
    series = gap_filled.select(*place_cols, "anio", new_members.alias("new_members"))

    place_window = Window.partitionBy(*place_cols).orderBy("anio")
    prior_year_count = lag("new_members").over(place_window)
    return series.withColumns(
        {
            "total_members": F.sum("new_members").over(place_window),
            "growth": try_divide(
                col("new_members") - prior_year_count, prior_year_count
            ),
        }
    )


def get_top_places(
    members: DataFrame, place_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return each year's `top_n` places by new members, breaking ties by ascending place."""
    counts = cohort_counts(filter_valid_memberships(members), place_cols, "new_members")
    # Compute totals outside the window so that each task shuffles only its local top N.
    yearly_totals = counts.groupBy("anio").agg(F.sum("new_members").alias("year_total"))
    rank_window = Window.partitionBy("anio").orderBy(desc("new_members"), *place_cols)
    ranked = counts.withColumn("place_rank", row_number().over(rank_window))
    return join_aggregate(
        ranked.where(col("place_rank") <= top_n), yearly_totals, ["anio"]
    ).select(
        "anio",
        "place_rank",
        *place_cols,
        "new_members",
        (col("new_members") / col("year_total")).alias("year_share"),
    )


def retention(members: DataFrame, place_cols: Sequence[str]) -> DataFrame:
    """Compute retention for each cohort and year in which any member joins in the same place."""
    # The collected set stays small: one entry per year, however many rows a member has.
    active_years = collect_set(F.year("joined")).alias("years")
    member_years = (
        filter_valid_memberships(members)
        .groupBy(*place_cols, "member_id")
        .agg(active_years)
    )
    activity = (
        member_years.select(
            *place_cols,
            array_min("years").alias("anio"),
            explode("years").alias("year"),
        )
        .groupBy(*place_cols, "anio", (col("year") - col("anio")).alias("years_later"))
        .agg(count("*").alias("active_members"))
    )
    # Every member is active in their first year, so the maximum count is the cohort size.
    cohort_size = F.max("active_members").over(Window.partitionBy(*place_cols, "anio"))
    return activity.select(
        *place_cols,
        "anio",
        "years_later",
        cohort_size.alias("cohort_size"),
        "active_members",
    ).withColumn("retention", col("active_members") / col("cohort_size"))


def forecast_linear_trend(
    members: DataFrame, place_cols: Sequence[str], history: range
) -> DataFrame:
    """Fit a least-squares line to each place's cohort sizes in `history` and forecast a year ahead.

    A missing year counts as 0 and adds nothing to the closed-form sums, so gaps need no filling.
    """
    if len(history) < 2 or history.step != 1:
        raise ValueError("a trend needs at least two consecutive years of history")
    mean_year = sum(history) / len(history)
    sum_of_squares = sum((year - mean_year) ** 2 for year in history)

    memberships = filter_valid_memberships(members).where(
        F.year("joined") < history.stop
    )
    fitted = (
        cohort_counts(memberships, place_cols, "new_members")
        .where(col("anio") >= history.start)
        .groupBy(*place_cols)
        .agg(
            F.sum("new_members").alias("history_members"),
            (
                F.sum((col("anio") - mean_year) * col("new_members")) / sum_of_squares
            ).alias("slope"),
        )
    )
    forecast = col("history_members") / len(history) + col("slope") * (
        history.stop - mean_year
    )
    return fitted.select(
        *place_cols,
        "history_members",
        F.round("slope", 1).alias("slope"),
        F.round(greatest(forecast, lit(0.0)), 1).alias("forecast"),
    )


def monthly_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new members per city and month, with each month's share of the yearly total."""
    return count_monthly_cohorts(read_table(spark, data_dir, "members"), CITY)


def cohort_growth_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly new members, running total and growth for each non-null city."""
    return compute_growth_series(
        read_table(spark, data_dir, "members").where(all_not_null("city")), CITY
    )


def top_cities_per_year(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    exclusions: Exclusions = EXCLUDED_PLACES,
) -> DataFrame:
    """Return the places with the most new members in each year, after applying `exclusions`."""
    included_members = read_table(spark, data_dir, "members").where(
        is_not_excluded(exclusions)
    )
    return get_top_places(included_members, FULL_PLACE, places)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each city's yearly cohort who join a group there in each later year."""
    return retention(read_table(spark, data_dir, "members"), CITY)


def cohort_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_year: int = 2023,
    history_years: int = 5,
) -> DataFrame:
    """Forecast next year's new members per non-null city from its recent cohorts' linear trend."""
    members_with_city = read_table(spark, data_dir, "members").where(
        all_not_null("city")
    )
    return forecast_linear_trend(
        members_with_city, CITY, range(forecast_year - history_years, forecast_year)
    )
