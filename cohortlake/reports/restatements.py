"""Per-delivery restatements of previously published yearly city counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    row_number,
    struct,
    year,
)

from cohortlake.functions.values import all_not_null
from cohortlake.sources.tables import read_table


def _compute_cohort_changes(members_df: DataFrame) -> DataFrame:
    """Return a row whenever a delivery adds a member to a city or moves them to an earlier year."""
    per_delivery_df = (
        members_df.where(all_not_null("member_id"))
        .groupBy("city", "member_id", "delivery_no")
        .agg(F.min(year("joined")).alias("year"))
    )
    member_window = Window.partitionBy("city", "member_id").orderBy("delivery_no")
    old_year = F.min("year").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = per_delivery_df.withColumns(
        {"was_known": row_number().over(member_window) > 1, "old_year": old_year}
    ).withColumn("new_year", least("old_year", "year"))
    return history_df.where(
        ~col("was_known") | ~col("new_year").eqNullSafe(col("old_year"))
    )


def build_restatement_log(members_df: DataFrame) -> DataFrame:
    """Count the members each delivery adds to or removes from a cohort, with the running total.

    All deliveries are compared in one pass, using a running minimum per city and member.
    """

    def make_change(year_col: str, is_gain: bool) -> Column:
        return struct(col(year_col).alias("anio"), lit(is_gain).alias("is_gain"))

    gain_and_loss = inline(
        array(make_change("new_year", True), make_change("old_year", False))
    )
    changes_df = (
        _compute_cohort_changes(members_df)
        .select("delivery_no", "city", "was_known", gain_and_loss)
        .where(col("is_gain") | col("was_known"))
        .groupBy("delivery_no", "city", "anio")
        .agg(
            count_if("is_gain").alias("gained"), count_if(~col("is_gain")).alias("lost")
        )
    )
    cohort_window = Window.partitionBy("city", "anio").orderBy("delivery_no")
    return changes_df.withColumn(
        "count_after", F.sum(col("gained") - col("lost")).over(cohort_window)
    )


def cohort_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery changes yearly city counts, including late-arriving data."""
    return build_restatement_log(read_table(spark, data_dir, "members"))
