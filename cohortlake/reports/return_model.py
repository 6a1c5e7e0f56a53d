"""Predict whether a member will join again within a year of their first join."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lead,
    lit,
    make_dt_interval,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from cohortlake.functions.values import all_not_null
from cohortlake.operators.cohorts import filter_valid_memberships
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.scratch import materialize, working_folder
from cohortlake.sources.storage import join_path
from cohortlake.sources.tables import read_table

RETURN_WINDOW_DAYS = 365

# All features are categorical and known at the time of the first join.
FEATURE_COLUMNS = ("hour", "has_bio", "country", "category", "join_mode")
NUM_HASHED_FEATURES = 2**14

# L2 regularization weakens as the training set grows, like a Gaussian prior on each coefficient.
PRIOR_PRECISION = 2.0


def label_first_joins(members: DataFrame) -> DataFrame:
    """Label each member's first join with whether another followed within `RETURN_WINDOW_DAYS`.

    Rows are pre-aggregated by member and time bucket of `RETURN_WINDOW_DAYS`. A return falls either
    in the first join's bucket or is the earliest join of the next one, so the window processes one
    row per year instead of every row of a very active member.
    """
    memberships = filter_valid_memberships(members)
    time_bucket = floor(
        unix_date(col("joined").cast("date")) / RETURN_WINDOW_DAYS
    ).alias("stretch")
    join_record = struct(
        "joined", "group_id", "country", col("bio").isNotNull().alias("has_bio")
    )
    member_buckets = memberships.groupBy("member_id", time_bucket).agg(
        F.min(join_record).alias("first"), F.max("joined").alias("last_joined")
    )
    member_window = Window.partitionBy("member_id").orderBy("stretch")
    deadline = col("first.joined") + make_dt_interval(lit(RETURN_WINDOW_DAYS))
    returned_in_next_bucket = coalesce(
        lead("first.joined").over(member_window) <= deadline, lit(False)
    )
    labeled = member_buckets.select(
        "member_id",
        "first.*",
        ((col("last_joined") > col("first.joined")) | returned_in_next_bucket).alias(
            "returned"
        ),
        row_number().over(member_window).alias("position"),
    )
    first_joins = labeled.where(col("position") == 1).drop("position")
    return first_joins.withColumnRenamed("joined", "first_joined")


def with_features(first_joins: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the hour of the first join and its group's features, keeping one row per member."""
    group_features = (
        groups.where(all_not_null("group_id"))
        .groupBy("group_id")
        .agg(F.min("category").alias("category"), F.min("join_mode").alias("join_mode"))
    )
    enriched = join_aggregate(first_joins, group_features, ["group_id"], "left")
    return enriched.withColumn("hour", hour("first_joined"))


def predict_return_probability(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit a logistic regression on `training` and add each candidate's probability as `score`.

    Members with the same features and label are aggregated into one weighted row, so training
    iterates over distinct category combinations rather than individual members.
    """
    num_examples, num_positives = training.agg(count("*"), count_if("returned")).first()
    if num_positives in (0, num_examples):
        return candidates.withColumn(
            "score", lit((num_positives + 1) / (num_examples + 2))
        )

    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    weighted_examples = training.groupBy(
        *FEATURE_COLUMNS, col("returned").cast("double").alias("label")
    ).count()
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        tol=1e-4,
    ).fit(hasher.transform(weighted_examples))
    scored = _save_and_reload_model(model, training.sparkSession).transform(
        hasher.transform(candidates)
    )
    return scored.select(
        *candidates.columns, vector_to_array("probability")[1].alias("score")
    )


def _save_and_reload_model(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Reload a fitted model to drop its session, which is unserializable after an `Observation`."""
    with working_folder(spark, "model") as folder:
        model.save(join_path(folder, "fitted"))
        return LogisticRegressionModel.load(join_path(folder, "fitted"))


def member_return_model(
    spark: SparkSession,
    data_dir: str,
    first_test_year: int = 2020,
    last_year: int = 2021,
    folder: str | None = None,
) -> DataFrame:
    """Train on the cohorts before `first_test_year` and score all cohorts up to `last_year`.

    Later cohorts are excluded because their first year is incomplete, so their labels are unknown.
    The examples are materialized under `folder`, which must exist while the result is in use.
    """
    first_joins = label_first_joins(read_table(spark, data_dir, "members"))
    cohort_year = year("first_joined")
    split = when(cohort_year < first_test_year, "train").otherwise("test")
    mature_cohorts = first_joins.where(cohort_year <= last_year).withColumn(
        "split", split
    )
    groups = read_table(spark, data_dir, "interest_groups")
    examples = materialize(with_features(mature_cohorts, groups), folder)
    scored = predict_return_probability(
        examples.where(col("split") == "train"), examples
    )
    return scored.select("member_id", "first_joined", "split", "returned", "score")
