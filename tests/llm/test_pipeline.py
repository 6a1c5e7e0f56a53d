import pytest

import corpus_pipeline
from cohortlake.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_packing import count_sequences

PIECE_COLUMNS = (
    "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
    "offset:bigint"
)
EXPECTED_SCHEMAS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.license_labels: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.benchmark_overlap: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.shard_layout: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.packed_pieces: PIECE_COLUMNS,
    queries.document_token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,"
    "over_limit:boolean",
    corpus_pipeline.run: PIECE_COLUMNS,
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    assert result_df.collect() == []


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    clean = {i: generate_text(i, 60 + 40 * i) for i in range(40)} | {
        40: EDGE_CASE_TEXTS[-1],
        None: generate_text("", 99),
    }
    # Synthetic low-quality, duplicate and benchmark-contaminated documents.
    low_quality = dict(
        enumerate(
            [*EDGE_CASE_TEXTS[:-1], generate_text(1, 200).replace(" ", "### ")], 100
        )
    )
    duplicates = {
        200: clean[3],
        201: clean[4].replace(" ", "  "),
        202: f"{clean[40]} pura",
    }
    contaminated = {
        300: f"{generate_text('a', 80)} {' '.join(benchmark_text.split()[5:15])} {generate_text('b', 80)}"
    }
    rows = [
        (i, text, "en", None)
        for i, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows + rows[:2], benchmark=[(1, benchmark_text)]
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "spans", "length"
    )
    expected_ids_by_stage = [
        [*clean, *duplicates, *contaminated, 0, 1],
        [*clean, *contaminated],
        [*clean],
    ]
    for (stage_name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / stage_name))
        filtered_df = spark.read.parquet(str(tmp_path / stage_name))
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted((row.doc_id for row in filtered_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )
        docs_df = filtered_df

    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in packed_rows} == set(clean) and count_sequences(
        packed_rows, 2048
    ) > 1
    assert set(corpus_pipeline.run(spark, data_dir).collect()) == set(packed_rows)
