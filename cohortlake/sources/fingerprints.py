"""Compute source file fingerprints in parallel, even within a single large file.

A fingerprint sums the hashes of all lines, each hashed with its line number. It therefore depends
on the file's bytes and their order, not on record IDs or how lines are grouped into records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    split,
    transform,
    xxhash64,
)

from cohortlake.sources.metadata import collect_metadata, metadata_frame
from cohortlake.sources.scratch import materialize, working_folder
from cohortlake.sources.source_files import Source

_EMPTY_FILE_FINGERPRINT = "0:0"

# `monotonically_increasing_id` stores the partition ID above the lower 33 bits.
_POSITION_BITS = 33


def compute_file_fingerprints(
    source: Source, tasks: int | None = None
) -> dict[int, str]:
    """Return fingerprints keyed by file ID. Only hashes are shuffled, never the text."""
    sort_keys = ("file_id", "record_id", "line_in_record")
    partition_args = () if tasks is None else (tasks,)
    with working_folder(source.spark, "fingerprints") as scratch_dir:
        hashes_df = materialize(_hash_lines(source), scratch_dir)
        sorted_df = hashes_df.repartitionByRange(
            *partition_args, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        indexed_df = sorted_df.select(
            "file_id", "hash", monotonically_increasing_id().alias("position")
        )
        lines_df = _with_line_numbers(materialize(indexed_df, scratch_dir))
        hash_sum = F.sum(xxhash64("line_no", "hash").cast("decimal(38, 0)"))
        fingerprints_df = lines_df.groupBy("file_id").agg(
            concat_ws(":", count("*"), hash_sum)
        )
        by_id = dict(collect_metadata(fingerprints_df, "source files"))
    return {
        file.file_id: by_id.get(file.file_id, _EMPTY_FILE_FINGERPRINT)
        for file in source.files
    }


def _hash_lines(source: Source) -> DataFrame:
    """Hash every line. A header has a null record ID, so it sorts first within its file."""
    headers_df = metadata_frame(
        source.spark,
        ((file.file_id, None, file.header_line) for file in source.files),
        "file_id bigint, record_id bigint, record_text string",
    )
    hashes = transform(split("record_text", "\n"), lambda line: xxhash64(line))
    records_df = source.records.select(*headers_df.columns).union(headers_df)
    return records_df.select(
        "file_id", "record_id", posexplode(hashes).alias("line_in_record", "hash")
    )


def _with_line_numbers(indexed_df: DataFrame) -> DataFrame:
    """Derive `line_no` from sorted positions. The window sees one row per file and partition."""
    lines_df = indexed_df.withColumn("range", shiftright("position", _POSITION_BITS))
    ranges_df = lines_df.groupBy("file_id", "range").agg(
        count("*").alias("lines"), F.min("position").alias("start")
    )
    prior_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("range")
    ) - col("lines")
    offsets_df = ranges_df.select(
        "file_id", "range", (prior_lines - col("start")).alias("shift")
    )
    joined_df = lines_df.join(offsets_df, ["file_id", "range"])
    return joined_df.withColumn("line_no", col("position") + col("shift"))
