"""Queries that run each operator on a full corpus table with production settings.

Each query returns one row per input row, or per piece, with values that are easy to validate:
counts, positions and checksums. For texts, spans and files, call the operators directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from cohortlake.llm.batches import to_utf8_bytes
from cohortlake.llm.corpus import read_corpus
from cohortlake.llm.decontamination import find_contamination
from cohortlake.llm.html_text import extract_main_text
from cohortlake.llm.language_model import score_documents, train_language_model
from cohortlake.llm.licenses import scan_licenses
from cohortlake.llm.packing import (
    tokenize_and_split_documents,
    assign_pieces_to_sequences,
)
from cohortlake.llm.quality import evaluate_quality
from cohortlake.llm.sharding import (
    SlotMapStore,
    assign_shards,
    compute_slot_sizes,
    with_group_key,
)
from cohortlake.llm.simhash import find_near_duplicate_groups
from cohortlake.llm.token_counts import count_tokens
from cohortlake.llm.tokenizing import resolve_tokenizer_path
from cohortlake.llm.url_filter import (
    classify_urls,
    label_by_host_words,
    train_url_classifier,
)
from cohortlake.sources.scratch import materialize, new_scratch_path

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allow or block, using a tree model trained on hostname word labels."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_urls(
        pages, train_url_classifier(label_by_host_words(pages)), URL_RULES
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base licenses each document mentions and the licenses whose notice it contains."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels(concat("phrases.label", "spans.label")).alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matched items."""
    documents, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matched_word_count = expr(
        "aggregate(spans, 0L, (n, span) -> n + span.last_word - span.first_word + 1)"
    )
    item_ids = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        matched_word_count.alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, quality filter result and Mahalanobis distance."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(read_corpus(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *base_columns, "base_failed", "kept", "distance")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 size-balanced shards and a position (`slot`) within it.

    Identical texts are co-located unless they would fill over half a shard. A null text counts as
    0 bytes. `grown_shard` is null because, with a slot map, the ID alone does not determine the
    shard.
    """
    text_bytes = to_utf8_bytes("text")
    records = materialize(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            xxhash64(text_bytes).alias("digest"),
        )
    )
    keyed = with_group_key(records, "digest", "doc_id", "size", SHARDS)
    slot_sizes = compute_slot_sizes(keyed, "group_key", "size")
    slot_map = SlotMapStore(spark, new_scratch_path(spark, "slot-map")).rebalance(
        slot_sizes, SHARDS
    )
    return assign_shards(keyed, "group_key", slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six sevenths of them.

    The rest are flagged as `held_out`. Documents with a null ID go to the training set.
    """
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(documents.where(~col("held_out")))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_layout` of all documents."""
    return packing_layout(read_corpus(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Assign pieces to 2,048-token sequences, replacing each piece's token IDs with a checksum."""
    pieces = tokenize_and_split_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 4,096-token context."""
    documents = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(documents, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
