"""Filter out documents that are statistical outliers for their language and source.

Everything here is a built-in DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortlake.llm.batches import passthrough_columns
from cohortlake.llm.robust_fit import (
    chi_square_quantile,
    fit_groups,
    squared_mahalanobis_distance,
)
from cohortlake.llm.words import WHITESPACE_DELIMITED_WORD, extract_words
from cohortlake.operators.joins import join_aggregate
from cohortlake.sources.scratch import materialize, working_folder

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_GROUP_SIZE = 30
FALSE_REJECTION_RATE = 1e-6

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_letters",
    "n_capitals",
)
# Maps each feature expression to a baseline standard deviation that regularizes every group's fit.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "ln(1 + n_symbols / n_words)": 0.03,
    "n_capitals / word_chars": 0.05,
    "n_letters / word_chars": 0.08,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.025,
    "n_dup_lines / n_lines": 0.12,
}
_ORIGIN_COLUMNS = ("lang", "source")
# Fallback order: a document is scored against the first of these groups that is large enough.
GROUPINGS = (_ORIGIN_COLUMNS, ("lang",), ())


def evaluate_quality(
    documents: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    min_group_size: int = MIN_GROUP_SIZE,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    folder: str | None = None,
) -> DataFrame:
    """Return the `STATISTICS` of each `text`, followed by `base_failed`, `distance` and `kept`.

    A document fails the base rules if it has fewer than 20 words (including null and empty texts)
    or over 30% of its words are in repeated n-grams. The remaining documents are used to fit a
    robust mean and covariance of the `FEATURES` per `lang` and `source`, with null treated as a
    regular grouping value. Documents with identical statistics are deduplicated first, so
    duplicates cannot bias the fit. `distance` is the Mahalanobis distance. A document is rejected
    if its tail probability under a normal distribution is at most `false_rejection_rate`.

    A source with fewer than `min_group_size` documents falls back to its language's fit, and a
    language that small falls back to the global fit. If the whole table is too small, `distance`
    is null and only the base rules apply.
    """
    output_columns = [*STATISTICS, "base_failed", "distance", "kept"]
    passthrough = struct(*passthrough_columns(keep, output_columns)).alias("carried")
    statistics = _with_statistics(
        documents.select(passthrough, *_ORIGIN_COLUMNS, "text")
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    df = materialize(statistics, folder).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )
    features = array(*(F.expr(expr) / stddev for expr, stddev in FEATURES.items()))

    with working_folder(documents.sparkSession, "quality") as work_dir:
        eligible = df.where(~col("base_failed")).drop("carried").distinct()
        points = materialize(
            eligible.select(*_ORIGIN_COLUMNS, features.alias("x")), work_dir
        )
        fits = fit_groups(
            _explode_groupings(points), len(FEATURES), work_dir, min_group_size
        )
        candidate_fits = join_aggregate(
            _explode_groupings(points.select(*_ORIGIN_COLUMNS).distinct()),
            fits,
            ["group"],
        )
        most_specific_fit = max_by(struct("center", "precision"), "group.level").alias(
            "fit"
        )
        selected_fits = materialize(
            candidate_fits.groupBy(*_ORIGIN_COLUMNS).agg(most_specific_fit), folder
        )

    df = join_aggregate(df, selected_fits, _ORIGIN_COLUMNS, "left")
    df = df.withColumn("x", when(~col("base_failed"), features))
    df = df.select("*", "fit.*").withColumn(
        "distance", sqrt(squared_mahalanobis_distance(len(FEATURES)))
    )
    max_distance = chi_square_quantile(1 - false_rejection_rate, len(FEATURES)) ** 0.5
    is_accepted = ~col("base_failed") & coalesce(
        col("distance") <= max_distance, lit(True)
    )
    return df.withColumn("kept", is_accepted).select("carried.*", *output_columns)


def drop_low_quality(
    documents: DataFrame, folder: str | None = None, **options
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged and with duplicates preserved.

    The number of rejected rows grows with the corpus, so they are never broadcast.
    """
    join_key = struct(
        "doc_id", *_ORIGIN_COLUMNS, xxhash64("text").alias("digest")
    ).alias("key")
    keyed = documents.select(
        join_key, *_ORIGIN_COLUMNS, "text", struct("*").alias("document")
    )
    evaluated = evaluate_quality(keyed, keep=["key"], folder=folder, **options)
    rejected_keys = materialize(
        evaluated.where(~col("kept")).select("key").distinct(), folder
    )
    return keyed.join(rejected_keys.hint("merge"), "key", "left_anti").select(
        "document.*"
    )


def _explode_groupings(df: DataFrame) -> DataFrame:
    """Explode each row into one row per level in `GROUPINGS`, with that level's `group` key."""

    def build_group_key(columns: Sequence[str]) -> Column:
        values = (
            when(lit(name in columns), col(name)).alias(name)
            for name in _ORIGIN_COLUMNS
        )
        return struct(lit(len(columns)).alias("level"), *values)

    return df.withColumn("group", explode(array(*map(build_group_key, GROUPINGS))))


def _with_statistics(df: DataFrame) -> DataFrame:
    """Replace `text` with its statistics. Split words on ASCII whitespace and skip blank lines."""
    other_columns = [name for name in df.columns if name != "text"]
    df = df.withColumn("text", coalesce("text", lit("")))
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WHITESPACE_DELIMITED_WORD)
    )
    df = df.withColumns(
        {"words": extract_words("text", WHITESPACE_DELIMITED_WORD), "lines": lines}
    )
    df = df.withColumn("signs", concat_ws("", "words"))
    stat_exprs = {
        "n_words": size("words"),
        "word_chars": length("signs"),
        "n_symbols": regexp_count("signs", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_letters": length("signs") - regexp_count("signs", lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count("signs", lit(r"\p{Lu}")),
    }
    return df.select(
        *other_columns,
        *(stat_exprs[name].cast("bigint").alias(name) for name in STATISTICS)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts have no repeated n-gram, which a cheap hash check detects. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """

    def map_ngrams(func: Callable[[Column, list[Column]], Column]) -> Column:
        starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
        return transform(starts, lambda i: func(i, [words[i + k] for k in offsets]))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(len(offsets)))
        )

    offsets = range(REPEAT_WINDOW)
    hashes = map_ngrams(lambda _, ngram: xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda i, ngram: struct(concat_ws(" ", *ngram).alias("text"), i.alias("start"))
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` uses it in an array loop."""
    return transform(array(value), lambda x: func(x))[0]
