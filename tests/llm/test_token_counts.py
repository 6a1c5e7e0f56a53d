from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlake.llm.queries import document_token_counts
from cohortlake.llm.token_counts import count_tokens
from cohortlake.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_plan, read_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*"aZ  ~.'s1\n\r\u0301é▁\u00a0", " the ", "<|endoftext|>", "</s>"]


@cache
def whole_text_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def tokenizer(name):
    return Tokenizer(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_whole_text_encoding(spark, name):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "n_tokens", "n_bytes"
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        (i, len(t.encode()), len(whole_text_encoder(name)(t)))
        for i, t in enumerate(texts)
    ]
    assert_rows(
        count_tokens(docs_df.union(docs_df), resolve_tokenizer_path(name)), expected * 2
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_splitting_and_word_caching_preserve_token_ids(name, texts):
    encoder = tokenizer(name)
    expected = list(map(whole_text_encoder(name), texts))
    assert [
        sum(encoder.encode(encoder.split(text.encode(), 1)), []) for text in texts
    ] == expected
    token_ids, offsets = encoder.ids(pa.array(map(str.encode, texts), pa.binary()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_split_into_small_chunks(name):
    assert (
        max(map(len, tokenizer(name).split(generate_text(1, 5000).encode(), 200))) < 300
    )


def test_text_is_not_split_when_vocabulary_has_multiword_tokens(tmp_path):
    # Synthetic vocabulary with a token, "a b", that spans a word boundary.
    vocabulary = {"a": 0, "b": 1, " ": 2, "a ": 3, "a b": 4}
    model = tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "b")])
    tokenizers.Tokenizer(model).save(str(tmp_path / "joined.json"))
    multiword_tokenizer = Tokenizer(str(tmp_path / "joined.json"))
    assert multiword_tokenizer.split(b"a b a b", 1) == [b"a b a b"]
    assert multiword_tokenizer.ids(pa.array([b"a b a b"]))[0].tolist() == [4, 2, 4]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer("ranks.tiktoken")


def test_counts_corpus_tokens_without_shuffle(spark, small_dir):
    encode = whole_text_encoder("piece_bpe_32k.model")
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := len(encode(row["text"])),
            n_tokens > 4096,
        )
        for row in read_rows(small_dir, "documents")
    ]
    counts_df = document_token_counts(spark, small_dir)
    assert_rows(counts_df, expected)
    assert "Exchange" not in get_plan(counts_df)
