"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
An exact unigram model with add-one smoothing provides a baseline for interpreting the scores.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
)

from cohortlake.llm.batches import to_list_array, passthrough_columns, map_texts, share
from cohortlake.llm.count_filter import (
    CountFilter,
    LogScale,
    decode_probe_levels,
    probe_sharded_filter,
    build_filter,
    cache_sized_slices,
    materialize_and_release_shuffle,
)
from cohortlake.llm.words import (
    WHITESPACE_DELIMITED_WORD,
    WordBatch,
    extend_hashes,
    scramble,
    split_words,
)
from cohortlake.sources.scratch import materialize, working_folder

ORDER = 3
# A context seen `c` times has the interpolation weight CONTEXT_WEIGHT * c / (c + CONTEXT_PRIOR).
CONTEXT_WEIGHT = 0.2
CONTEXT_PRIOR = 4.0
# Maximum size of the filter shard loaded by one task.
FILTER_TASK_BYTES = 96 << 20
# Size limit for broadcasting the most frequent words. The rest are looked up with a join.
WORDS_BROADCAST_BYTES = 48 << 20

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
# Approximate memory overhead per word while building the frequent-word index.
_BYTES_PER_WORD = 100
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_BUNDLE_SCHEMA = "bundle struct<hashes: binary, codes: binary, counts: binary>"
_BUNDLE_TYPES = {"hashes": np.uint64, "codes": np.int32, "counts": np.int64}


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram filter, an exact `(word, count)` table, and total and distinct token counts."""

    ngrams: CountFilter
    order: int
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int

    @property
    def add_one_total(self) -> int:
        """The denominator for add-one smoothing, including one count for the unknown word."""
        return self.tokens + self.distinct_tokens + 1


@dataclass(frozen=True)
class _Tokens:
    """A batch of texts with `counts` tokens each. Token `i` has the hash `hashes[codes[i]]`."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: WordBatch) -> "_Tokens":
        hashes = _hashes([*words.vocabulary.tolist(), _END_TOKEN])
        codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
        return cls(hashes, codes, words.counts + 1)

    @classmethod
    def unpack(cls, bundle: pa.Scalar) -> "_Tokens":
        fields = bundle.as_py()
        return cls(
            *(
                _from_byte_planes(fields[name], dtype)
                for name, dtype in _BUNDLE_TYPES.items()
            )
        )

    def pack(self) -> dict[str, bytes]:
        fields = vars(self)
        return {
            name: _to_byte_planes(fields[name], dtype)
            for name, dtype in _BUNDLE_TYPES.items()
        }

    def counted_keys(self, order: int) -> np.ndarray:
        """Return one hash per occurrence of each n-gram of up to `order` tokens within a text."""
        keys = self._with_longer_keys(self.hashes[self.codes], order)
        return keys[_valid_ngram_mask(self.counts, order).ravel()]

    def asked_keys(self, order: int) -> np.ndarray:
        """Return the probe keys: distinct unigram hashes, then higher-order n-gram hashes."""
        return self._with_longer_keys(self.hashes, order)

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Reshape values for `asked_keys`: row `k` holds the (k + 1)-gram ending at each token."""
        unigrams, higher_order = np.split(values, [len(self.hashes)])
        return np.append(unigrams[self.codes], higher_order).reshape(
            -1, len(self.codes)
        )

    def _with_longer_keys(self, unigrams: np.ndarray, order: int) -> np.ndarray:
        """Append the hashes of the bigrams ending at each token, then the trigrams, and so on."""
        context_size = order - 1
        keys = np.empty(len(unigrams) + context_size * len(self.codes), np.uint64)
        keys[: len(unigrams)] = unigrams
        higher_order = keys[len(unigrams) :].reshape(context_size, len(self.codes))
        padded = np.pad(self.codes, (context_size, 0), mode="wrap")
        for chunk in cache_sized_slices(len(self.codes)):
            ngram_hashes = token_hashes = self.hashes.take(
                padded[chunk.start : chunk.stop + context_size]
            )
            for k in range(context_size):
                ngram_hashes = scramble(
                    extend_hashes(ngram_hashes[:-1], token_hashes[k + 1 :])
                )
                higher_order[k, chunk] = ngram_hashes[context_size - k - 1 :]
        return keys


@dataclass(frozen=True)
class _WordCounts:
    """A word count lookup table, stored as flat arrays sorted by word hash."""

    hashes: np.ndarray
    words: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "_WordCounts":
        words, counts = (column.to_numpy() for column in vocabulary.toArrow().columns)
        hashes = _hashes(words)
        order = np.argsort(hashes)
        return cls(
            hashes[order], pa.array(words[order], pa.large_binary()), counts[order]
        )

    def look_up(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's count, or 0. On a hash collision, only the first entry is found."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        # Search in ascending hash order to keep memory access sequential.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.intp)
        indices[order] = np.searchsorted(self.hashes[:-1], hashes[order])
        is_match = pc.equal(self.words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        return self.counts[indices] * is_match


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _to_byte_planes(values: np.ndarray, kind: type) -> bytes:
    """Serialize values grouped by byte position, so that unused high bytes compress well."""
    return (
        values.astype(kind).view(np.uint8).reshape(len(values), -1).T.copy().tobytes()
    )


def _from_byte_planes(planes: bytes, kind: type) -> np.ndarray:
    by_plane = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.stack(by_plane, axis=1).ravel().view(kind)


def train_language_model(
    documents: DataFrame,
    order: int = ORDER,
    scale: LogScale = LogScale(),
    folder: str | None = None,
) -> LanguageModel:
    """Count the tokens and n-grams up to `order` in the `text` column, including duplicate rows.

    A null or empty text contributes only the end token. Rare n-grams are not pruned, so a text
    from the training set matches its own n-grams and scores higher than a held-out one.
    """

    def count_words(texts: pa.Array) -> tuple:
        words = split_words(texts, WHITESPACE_DELIMITED_WORD)
        return [*words.vocabulary, _END_TOKEN], np.append(
            np.bincount(words.codes), len(texts)
        )

    def hash_ngrams(texts: pa.Array) -> np.ndarray:
        return _Tokens.of(split_words(texts, WHITESPACE_DELIMITED_WORD)).counted_keys(
            order
        )

    partial_counts = map_texts(documents, count_words, "word binary, count bigint")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = materialize_and_release_shuffle(counts, folder)
    num_tokens, num_distinct = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    ngrams = build_filter(documents, hash_ngrams, order * num_tokens, scale, folder)
    return LanguageModel(ngrams, order, vocabulary, num_tokens, num_distinct)


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    filter_bytes: int = FILTER_TASK_BYTES,
    words_bytes: int = WORDS_BROADCAST_BYTES,
    folder: str | None = None,
) -> DataFrame:
    """Return `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities per `text`.

    `score` interpolates the relative frequencies of all n-gram orders, as estimated by the filter.
    `base_score` comes from the exact add-one unigram model. A null or empty text is scored as a
    single end token, and a model trained on an empty corpus scores every text 0.

    The filter is probed in shards of up to `filter_bytes`. The most frequent words are broadcast up
    to `words_bytes`, and the rest are joined. Neither limit affects the results.
    """
    spark = documents.sparkSession
    input_df = documents.select(
        struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("document"), "text"
    )
    frequent_words = share(
        spark, _collect_frequent_words(model.vocabulary, words_bytes)
    )

    def scan_batch(texts: pa.Array) -> tuple:
        words = split_words(texts, WHITESPACE_DELIMITED_WORD)
        tokens = _Tokens.of(words)
        return *_score_frequent_words(
            words, tokens, frequent_words.value
        ), _pack_bundle_in_first_row(tokens)

    schema = f"n_tokens bigint, known bigint, logs double, rare array<binary>, {_BUNDLE_SCHEMA}"
    with working_folder(spark, "scoring") as work_dir:
        scanned = map_texts(input_df, scan_batch, schema, ["document"])
        with_row_ids = scanned.withColumn("row", monotonically_increasing_id())
        scanned = materialize_and_release_shuffle(with_row_ids, work_dir)
        scores = _score_bundles(scanned, model, filter_bytes, work_dir)
        scored = scanned.join(scores.hint("merge"), "row")
        return materialize(_add_rare_word_scores(scored, scanned, model), folder)


def _valid_ngram_mask(token_counts: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the n-grams that do not cross a text boundary."""
    mask = np.ones((order, token_counts.sum()), bool)
    text_starts = np.cumsum(token_counts) - token_counts
    for offset in range(order - 1):
        mask[offset + 1 :, text_starts[token_counts > offset] + offset] = False
    return mask


def _log_probabilities(
    scale: LogScale, add_one_total: int, levels: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Score each text, capping n-gram counts at their sub-n-gram counts to limit false positives."""
    levels = levels * _valid_ngram_mask(token_counts, len(levels))
    context_levels = np.zeros_like(levels[1:])
    for k, contexts in enumerate(context_levels):
        contexts[1:] = levels[k, :-1]
        contexts[np.cumsum(token_counts) - token_counts] = 0
        levels[k + 1] = np.minimum(levels[k + 1], np.minimum(contexts, levels[k]))

    counts = scale.counts(np.arange(int(levels.max()) + 1))
    log_probs = np.empty(levels.shape[1])
    unigram_probs = np.minimum((counts + 1) / add_one_total, 1)
    for chunk in cache_sized_slices(len(log_probs)):
        probs = unigram_probs.take(levels[0, chunk])
        for ngram_level, context_level in zip(
            levels[1:, chunk], context_levels[:, chunk], strict=True
        ):
            ngram_counts = counts.take(ngram_level)
            contexts = counts.take(context_level)
            probs += (
                CONTEXT_WEIGHT
                * (ngram_counts - contexts * probs)
                / (contexts + CONTEXT_PRIOR)
            )
        log_probs[chunk] = np.log10(probs)
    return _sum_per_text(log_probs, token_counts)


def _sum_per_text(values: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(token_counts) - token_counts)


def _pack_bundle_in_first_row(tokens: _Tokens) -> list[dict | None]:
    return [tokens.pack()] + [None] * (len(tokens.counts) - 1)


def _score_bundles(
    scanned: DataFrame, model: LanguageModel, filter_bytes: int, folder: str
) -> DataFrame:
    """Compute the `score` of each `row`. A bundle covers consecutive rows, starting at its own."""
    order = model.order
    block_count = model.ngrams.block_count
    compute_scores = partial(
        _log_probabilities, model.ngrams.scale, model.add_one_total
    )

    def get_probe_keys(bundle: pa.Scalar) -> np.ndarray:
        return _Tokens.unpack(bundle).asked_keys(order)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row_id, bundle, probe_results in zip(*batch.columns, strict=True):
                tokens = _Tokens.unpack(bundle)
                key_levels = decode_probe_levels(
                    tokens.asked_keys(order), probe_results, block_count
                )
                levels = tokens.per_token(key_levels)
                row_ids = first_row_id.as_py() + np.arange(len(tokens.counts))
                yield pa.record_batch(
                    {"row": row_ids, "score": compute_scores(levels, tokens.counts)}
                )

    bundles = scanned.where(col("bundle").isNotNull()).select("row", "bundle")
    probed = probe_sharded_filter(
        bundles, get_probe_keys, model.ngrams, filter_bytes, folder
    )
    return materialize_and_release_shuffle(
        probed.mapInArrow(score_batches, "row bigint, score double"), folder
    )


def _collect_frequent_words(vocabulary: DataFrame, limit: int) -> _WordCounts:
    """Collect the end token and all words above a count threshold chosen to fit `limit` bytes."""
    bucket = floor(4 * log2("count"))
    bucket_sizes = vocabulary.groupBy(bucket).agg(
        F.sum(length("word") + _BYTES_PER_WORD)
    )
    is_end_token = col("word") == _END_TOKEN
    for bucket_id, size in sorted(bucket_sizes.collect(), reverse=True):
        limit -= size
        if limit < 0:
            return _WordCounts.of(vocabulary.where(is_end_token | (bucket > bucket_id)))
    return _WordCounts.of(vocabulary)


def _score_frequent_words(
    words: WordBatch, tokens: _Tokens, frequent_words: _WordCounts
) -> tuple:
    """Return each text's total and frequent token counts, log10(count + 1) sum, and rare tokens."""
    distinct_words = pa.array([*words.vocabulary.tolist(), _END_TOKEN], pa.binary())
    counts = frequent_words.look_up(distinct_words, tokens.hashes)
    rare_positions = np.flatnonzero((counts == 0)[tokens.codes])
    text_indices = np.searchsorted(
        np.cumsum(tokens.counts), rare_positions, side="right"
    )
    return (
        tokens.counts,
        tokens.counts - np.bincount(text_indices, minlength=len(tokens.counts)),
        _sum_per_text(np.log10(counts + 1)[tokens.codes], tokens.counts),
        to_list_array(
            text_indices,
            distinct_words.take(tokens.codes[rare_positions]),
            len(tokens.counts),
        ),
    )


def _add_rare_word_scores(
    scored: DataFrame, scanned: DataFrame, model: LanguageModel
) -> DataFrame:
    """Add rare words to the baseline score. Frequent words bypass the join to avoid data skew."""

    def add_rare_sum(name: str) -> Column:
        return col(name) + coalesce(f"rare_{name}", lit(0))

    rare_counts = scanned.select("row", explode("rare").alias("word")).join(
        model.vocabulary, "word"
    )
    rare_sums = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_logs"),
    )
    base_score = add_rare_sum("logs") - col("n_tokens") * log10(
        lit(model.add_one_total)
    )
    result = scored.join(rare_sums, "row", "left").withColumns(
        {"n_known": add_rare_sum("known"), "base_score": base_score}
    )
    return result.select("document.*", *_RESULT_COLUMNS)
