"""Config-driven first-seen cohort counts for any table."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortlake.operators.cohorts import (
    PERIOD_COLUMNS,
    Exclusions,
    cohort_counts,
    is_not_excluded,
)
from cohortlake.sources.metadata import union_with_schema
from cohortlake.sources.tables import resolve_table_path

DEFAULT_SETTINGS = files(__package__) / "cohort_settings.json"


@dataclass(frozen=True)
class CohortConfig:
    """Count each `entity` of `table` once per `place`, in the `period` of its earliest `time`."""

    name: str
    table: str
    place: Sequence[str]
    entity: str
    time: str
    period: str = "year"
    exclusions: Exclusions = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.period not in PERIOD_COLUMNS:
            raise ValueError(
                f"the period of {self.name} must be one of {list(PERIOD_COLUMNS)}"
            )

    def count(self, df: DataFrame) -> DataFrame:
        place_cols = {
            f"place_{i}": column for i, column in enumerate(self.place, start=1)
        }
        normalized_df = df.where(is_not_excluded(self.exclusions)).select(
            *(
                col(column).cast("string").alias(name)
                for name, column in place_cols.items()
            ),
            col(self.entity).alias("entity"),
            col(self.time).alias("time"),
        )
        counts_df = cohort_counts(
            normalized_df, list(place_cols), "entities", "entity", "time", self.period
        )
        return counts_df.withColumn("setting", lit(self.name))


def parse_cohort_configs(json_text: str) -> list[CohortConfig]:
    """Parse a JSON array of objects with the fields of `CohortConfig`."""
    return [CohortConfig(**record) for record in json.loads(json_text)]


def count_configured_cohorts(
    spark: SparkSession,
    configs: Sequence[CohortConfig],
    load_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Union the cohort counts of all configs. `load_table` maps a table name to its DataFrame."""
    num_place_cols = max((len(config.place) for config in configs), default=0)
    place_ddl = "".join(f"place_{i} string, " for i in range(1, num_place_cols + 1))
    schema = f"setting string, {place_ddl}anio int, mes int, entities bigint"
    return union_with_schema(
        spark, (config.count(load_table(config.table)) for config in configs), schema
    )


def cohorts_from_settings(
    spark: SparkSession, data_dir: str, configs: Sequence[CohortConfig] | None = None
) -> DataFrame:
    """Compute cohort counts for the given configs, defaulting to those bundled with the library."""
    if configs is None:
        configs = parse_cohort_configs(DEFAULT_SETTINGS.read_text(encoding="utf-8"))
    table_names = {config.table for config in configs}
    tables = {
        name: spark.read.parquet(resolve_table_path(spark, data_dir, name))
        for name in table_names
    }
    return count_configured_cohorts(spark, configs, tables.get)
