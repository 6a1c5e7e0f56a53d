import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlake.llm import count_filter, language_model
from cohortlake.llm.count_filter import (
    LoadedFilter,
    LogScale,
    decode_probe_levels,
    build_filter,
)
from cohortlake.llm.language_model import (
    CONTEXT_PRIOR,
    CONTEXT_WEIGHT,
    score_documents,
    train_language_model,
)
from cohortlake.llm.queries import language_model_scores
from cohortlake.llm.words import WHITESPACE_DELIMITED_WORD, scramble
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, read_rows


def tokens(text):
    return (*words(text, WHITESPACE_DELIMITED_WORD), None)


def fit_baseline_model(texts):
    counts = Counter(token for text in texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts),
        )

    return score, counts.total(), smoothed_total


def compute_exact_scores(train_texts, texts):
    """Score texts with a reference trigram model that stores quantised counts in a dict."""
    ngram_counts = Counter(
        doc_tokens[i : i + n]
        for doc_tokens in map(tokens, train_texts)
        for n in (1, 2, 3)
        for i in range(len(doc_tokens) - n + 1)
    )
    counts = Counter(
        dict(
            zip(
                ngram_counts,
                LogScale().counts(LogScale().levels(list(ngram_counts.values()))),
            )
        )
    )
    smoothed_total = fit_baseline_model(train_texts)[2]

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        context_count = counts[ngram[:-1]]
        weight = CONTEXT_WEIGHT * context_count / (context_count + CONTEXT_PRIOR)
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * compute_probability(ngram[1:])

    return [
        sum(
            math.log10(compute_probability(doc_tokens[max(i - 2, 0) : i + 1]))
            for i in range(len(doc_tokens))
        )
        for doc_tokens in map(tokens, texts)
    ]


def chained(seed, count=120):
    """Generate Markov chain text in which each word has three possible successors."""
    rng, word_id = random.Random(seed), seed
    return " ".join(
        f"W{(word_id := (7 * word_id + rng.randrange(3)) % 101)}" for _ in range(count)
    )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(count_filter, "BLOCK_KEYS", 5000)


def test_quantised_counts_are_within_a_factor_of_sqrt_two():
    counts = np.array([*range(1, 3000), 10**15])
    ratios = LogScale().counts(LogScale().levels(counts)) / counts
    assert np.all(np.abs(np.log2(ratios)) <= 0.5) and LogScale().levels(
        [0, 1]
    ).tolist() == [0, 1]


def test_filter_never_underestimates_and_rarely_overestimates(spark, small_blocks):
    counts = np.array(
        [1 + 3000 // (1 + key) + key % 3 for key in range(8000)] + [0] * 8000
    )
    token_ids = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    texts = [" ".join(map(str, chunk)) for chunk in np.array_split(token_ids, 20)]

    def extract_keys(batch):
        return scramble(np.array(b" ".join(batch.to_pylist()).split(), np.uint64))

    built_filter = build_filter(
        documents(spark, texts), extract_keys, len(token_ids), LogScale()
    )
    loaded_filter = LoadedFilter(
        built_filter.blocks.toArrow(), built_filter.block_count
    )
    keys = scramble(np.arange(len(counts), dtype=np.uint64))
    errors = loaded_filter.levels(keys) - LogScale().levels(counts)
    assert (
        built_filter.block_count > 5
        and errors.min() == 0
        and np.mean(errors > 0) < 0.02
    )


def test_broadcast_and_join_scores_match_reference_model(spark, small_blocks):
    train_texts = [*map(chained, range(60)), *EDGE_CASE_TEXTS[:-1] * 2]
    unseen_text = chained(99)
    shuffled_text = " ".join(random.Random(0).sample(unseen_text.split(), 120))
    texts = [unseen_text, shuffled_text, chained(98, 20_000), *EDGE_CASE_TEXTS[:-1]]
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_texts), "word", "count")
    )
    df = with_conflicting_columns(
        documents(spark, texts), "score", "rare", "keys", "bundle"
    )
    results = collect_by_id(score_documents(df, model))

    score_baseline = fit_baseline_model(train_texts)[0]
    for i, expected in enumerate(compute_exact_scores(train_texts, texts)):
        assert results[i][1:4] == pytest.approx(score_baseline(texts[i]), rel=1e-9)
        assert results[i].score == pytest.approx(expected, rel=0.02, abs=0.4)
    assert (
        results[0].score > 0.6 * results[0].base_score
        and results[1].score < results[1].base_score
    )

    joined_df = score_documents(df.union(df), model, filter_bytes=0, words_bytes=2000)
    assert_rows(joined_df, list(map(tuple, results.values())) * 2)


@pytest.mark.parametrize("filter_bytes", [0, 1000])
def test_singleton_ngrams_contribute_to_score(spark, filter_bytes):
    df = documents(spark, ["a b"])
    result = score_documents(
        df, train_language_model(df), filter_bytes=filter_bytes
    ).first()
    weight = CONTEXT_WEIGHT / (1 + CONTEXT_PRIOR)
    unigram = 2 / 7
    bigram = weight + (1 - weight) * unigram
    trigram = weight + (1 - weight) * bigram
    assert result.n_known == 3
    assert result.score == pytest.approx(
        math.log10(unigram * bigram * trigram), rel=1e-9
    )


def test_scores_stay_aligned_across_multiple_batches_in_one_task(spark, small_blocks):
    model = train_language_model(documents(spark, map(chained, range(60))))
    texts = [chained(seed, 10 + seed) + " " + "x" * 300_000 for seed in range(25)]
    df = documents(spark, [*texts, None]).coalesce(1)
    expected = list(map(tuple, score_documents(df, model).collect()))
    assert_rows(score_documents(df, model, filter_bytes=0), expected)
    assert_rows(score_documents(df.limit(0), model, filter_bytes=0), [])


def test_shuffle_rows_per_batch_are_bounded_with_many_filter_blocks(spark, monkeypatch):
    map_texts = count_filter.map_texts
    captured_dfs = []

    def spy_map_texts(*args):
        captured_dfs.append(map_texts(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(count_filter, "BLOCK_KEYS", 20)
    monkeypatch.setattr(count_filter, "map_texts", spy_map_texts)
    train_texts = list(map(chained, range(60)))
    texts = [chained(1), chained(99), None]
    model = train_language_model(documents(spark, train_texts).coalesce(1))
    assert model.ngrams.block_count > 1000 and captured_dfs[0].count() <= 128

    monkeypatch.setattr(
        model.ngrams.blocks, "toArrow", lambda: pytest.fail("filter collected")
    )
    results = collect_by_id(score_documents(documents(spark, texts), model))
    for i, expected in enumerate(compute_exact_scores(train_texts, texts)):
        assert results[i].score == pytest.approx(expected, rel=0.02, abs=0.4)
    joined_df = score_documents(documents(spark, texts), model, filter_bytes=0)
    assert_rows(joined_df, list(map(tuple, results.values())))


def test_duplicate_lookup_keys_are_probed_once(spark, monkeypatch):
    keys = scramble(np.arange(1, 4, dtype=np.uint64))
    inserted_keys = keys.repeat([1000, 1, 0])
    built_filter = build_filter(
        documents(spark, ["a"]), lambda _: inserted_keys, len(inserted_keys), LogScale()
    )
    loaded_filter = LoadedFilter(
        built_filter.blocks.toArrow(), built_filter.block_count
    )
    hash_counts = []

    def spy_scramble(values):
        hash_counts.append(len(values))
        return scramble(values)

    monkeypatch.setattr(count_filter, "scramble", spy_scramble)
    assert loaded_filter.levels(np.tile(keys, 20_000)).tolist() == [10, 1, 0] * 20_000
    assert sum(hash_counts) == 11 + 2 + 1


@pytest.mark.parametrize("block_count", [1, 1000, 100_000, 2**31])
def test_decoded_levels_align_with_keys_for_any_block_count(block_count):
    rng = np.random.default_rng(0)
    adjacent_keys = rng.integers(0, 2**64, (5000, 1), np.uint64) ^ np.arange(
        4, dtype=np.uint64
    )
    keys = rng.choice(adjacent_keys.ravel(), 50_000)
    addresses = [((key >> 32) % block_count, key % 2**32) for key in keys.tolist()]
    levels = {address: i % 101 for i, address in enumerate(sorted(set(addresses)))}
    result = decode_probe_levels(keys, pa.scalar([bytes(levels.values())]), block_count)
    assert result.tolist() == [levels[address] for address in addresses]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_are_independent_of_key_chunk_size(spark, monkeypatch, order):
    df = documents(spark, [*map(chained, range(8)), *EDGE_CASE_TEXTS[:-1]])

    def train_and_score():
        return collect_by_id(
            score_documents(df, train_language_model(df.where("doc_id > 1"), order))
        )

    expected = train_and_score()
    monkeypatch.setattr(count_filter, "_CACHED_KEYS", 3)
    assert train_and_score() == expected


def test_baseline_is_unaffected_by_hash_collisions(spark, monkeypatch):
    def hash_by_length(vocabulary):
        return np.array([len(word) // 3 for word in vocabulary], np.uint64)

    monkeypatch.setattr(language_model, "_hashes", hash_by_length)
    train_texts = ["a a a b ab", "abc b a\x00", None]
    texts = ["b a c", "abd abc a\x00", None]
    model = train_language_model(documents(spark, train_texts))
    results = collect_by_id(score_documents(documents(spark, texts), model))
    score_baseline = fit_baseline_model(train_texts)[0]
    for i, text in enumerate(texts):
        assert results[i][1:4] == pytest.approx(score_baseline(text), rel=1e-9)


@pytest.mark.parametrize("filter_bytes", [-1, 1000])
def test_model_trained_on_empty_corpus_scores_zero(spark, filter_bytes):
    model = train_language_model(documents(spark, []))
    scores_df = score_documents(
        documents(spark, ["a b", None]), model, filter_bytes=filter_bytes
    )
    assert_rows(scores_df, [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)])


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_documents(
    spark, medium_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    score_baseline, num_train_tokens, _ = fit_baseline_model(
        text for i, text in texts.items() if i not in held_out_ids
    )
    results = collect_by_id(language_model_scores(spark, medium_dir))
    for i, text in texts.items():
        num_tokens, num_known, score = score_baseline(text)
        assert results[i][1:5] == (
            i in held_out_ids,
            num_tokens,
            num_known,
            num_train_tokens,
        )
        assert results[i].base_score == pytest.approx(score, rel=1e-9)
    assert (
        sum(results[i].base_score for i in held_out_ids)
        < sum(results[i].score for i in held_out_ids)
        < 0
    )
