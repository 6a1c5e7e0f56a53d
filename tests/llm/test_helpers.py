import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from cohortlake.llm.batches import balanced_ranges, map_texts
from cohortlake.llm.numbering import with_global_row_number
from cohortlake.llm.words import (
    ALPHANUMERIC_WORD,
    WHITESPACE_DELIMITED_WORD,
    split_words,
)
from cohortlake.session import temporary_settings
from tests.llm.support import documents, words


@pytest.mark.parametrize("pattern", [WHITESPACE_DELIMITED_WORD, ALPHANUMERIC_WORD])
@settings(deadline=None, database=None)
@given(st.lists(st.text("aB7 \n\x0b.\x00É\u00a0🙂", max_size=12), max_size=6))
def test_batch_tokenization_matches_per_text_tokenization(pattern, texts):
    result = split_words(
        pa.array([b"skipped", *map(str.encode, texts)], pa.binary())[1:], pattern
    )
    tokens = [word.decode() for word in result.vocabulary[result.codes]]
    assert [
        tokens[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ] == [words(text, pattern) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300), max_size=40))
def test_balanced_ranges_cover_all_items_with_bounded_size(sizes):
    ranges = list(balanced_ranges(sizes, 100))
    assert [i for start, end in ranges for i in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start + 1 : end]) <= 100 for start, end in ranges)


def test_map_texts_aligns_passthrough_columns_and_overwrites_name_conflicts(spark):
    df = documents(spark, [None, *("é" * n for n in range(1, 30))]).coalesce(1)
    lengths_df = map_texts(
        df,
        lambda texts: ([len(text.as_py()) for text in texts],),
        "n_chars bigint",
        keep=["doc_id", "n_chars"],
        batch_bytes=50,
    )
    assert lengths_df.collect() == [(n, 2 * n) for n in range(30)]


def test_row_numbers_are_contiguous_and_skewed_key_spans_partitions(spark):
    df = spark.range(900).select(when(col("id") % 9 == 0, -col("id")).alias("value"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_global_row_number(df, ["value"])
    assert max(spark.read.parquet(path).count() for path in result.inputFiles()) < 200
    assert [row.number for row in result.orderBy("value", "number").collect()] == list(
        range(900)
    )
