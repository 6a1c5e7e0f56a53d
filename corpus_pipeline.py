"""Pipeline that turns raw documents into packed training sequences.

A stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` holds the corpus tables. The first
three filter documents and leave all columns unchanged. The first stage drops null and empty texts
and the second drops duplicate rows; nulls in other columns are preserved. Every stage accepts an
empty table.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm.corpus import read_corpus
from cohortlake.llm.decontamination import drop_contaminated
from cohortlake.llm.quality import drop_low_quality
from cohortlake.llm.queries import packing_layout
from cohortlake.llm.simhash import drop_near_duplicates
from cohortlake.session import build_session
from cohortlake.sources.scratch import materialize, scratch_scope, working_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of 2,048 tokens."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result as Parquet."""
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus(spark, sf_dir, "documents")
    with working_folder(spark, "corpus") as work_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), work_dir)
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the places of the pieces, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
