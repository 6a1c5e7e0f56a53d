"""Schemas and reader for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources.tables import resolve_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It has at least the columns in `SCHEMAS`, though id types may differ."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))
