"""Detect inconsistent spellings that split a city's counts across rows, and suggest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, max_by, struct, when

from cohortlake.functions.values import all_not_null, single_edit_hashes, spelling_key
from cohortlake.operators.joins import join_aggregate
from cohortlake.places import FULL_PLACE
from cohortlake.sources.scratch import materialize
from cohortlake.sources.tables import read_table

_NAME_KEY = ("country", "state", "city_key")
_PATTERN_KEY = ("country", "state", "pattern")


def _with_most_frequent_fuzzy_match(city_names: DataFrame) -> DataFrame:
    """Add the state's most frequent name within edit distance 1, which may be the name itself.

    Only the most frequent name per pattern is kept, which avoids a pairwise join of similar names.
    """
    patterns = city_names.withColumn(
        "pattern", explode(single_edit_hashes(col("city_key")))
    )
    best_per_pattern = patterns.groupBy(*_PATTERN_KEY).agg(
        F.max("own").alias("neighbour")
    )
    candidates = join_aggregate(patterns, best_per_pattern, _PATTERN_KEY)
    return candidates.groupBy(*_NAME_KEY, "own").agg(
        F.max("neighbour").alias("neighbour")
    )


def suggest_spellings(
    members: DataFrame, dominance: float, folder: str | None = None
) -> DataFrame:
    """Suggest the canonical spelling for each city name that deviates from it within its state.

    A 'variant' differs only in case, whitespace or Unicode form. A 'typo' is one edit away from a
    name with at least `dominance` times as many rows. Ties go to the spelling that sorts last.
    Spelling counts are materialized under `folder`, which must exist while the result is in use.
    """
    if dominance <= 1:
        raise ValueError("a typo must be rarer than the name it is taken for")
    place_counts = members.groupBy(*FULL_PLACE).count()
    keyed_counts = place_counts.withColumn("city_key", spelling_key(col("city")))
    spellings = materialize(keyed_counts.where(all_not_null("city_key")), folder)

    canonical_spelling = max_by("city", struct("count", "city")).alias("city")
    name_stats = struct(F.sum("count").alias("rows"), canonical_spelling).alias("own")
    city_names = spellings.groupBy(*_NAME_KEY).agg(name_stats)
    is_typo = col("neighbour.rows") >= dominance * col("own.rows")
    target = when(is_typo, col("neighbour")).otherwise(col("own"))
    suggestions = join_aggregate(
        spellings, _with_most_frequent_fuzzy_match(city_names), _NAME_KEY
    ).select(
        *FULL_PLACE,
        col("count").alias("row_count"),
        target.city.alias("suggested_city"),
        target.rows.alias("suggested_rows"),
        when(is_typo, "typo").otherwise("variant").alias("kind"),
    )
    return suggestions.where(col("city") != col("suggested_city"))


def city_spelling_fixes(
    spark: SparkSession, data_dir: str, dominance: float = 5, folder: str | None = None
) -> DataFrame:
    """Return the variants and typos that split a city's counts, each with a suggested spelling."""
    return suggest_spellings(read_table(spark, data_dir, "members"), dominance, folder)
