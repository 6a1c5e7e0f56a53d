"""URL filtering that applies explicit allow/block rules first, then gradient-boosted trees."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from cohortlake.llm.batches import passthrough_columns
from cohortlake.llm.urls import url_host, url_path, url_query
from cohortlake.llm.words import lower_ascii
from cohortlake.sources.scratch import materialize, working_folder

TRAINING_ROWS = 50_000
TREES = 12
TREE_DEPTH = 4

# Words that mark a host as gambling, adult, drug-selling, spam or advertising.
BLOCKED_HOST_WORDS = (
    "ads adult bet bets betting casino malware pills poker porn spam tracker viagra warez xxx"
).split()

_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_LABELS = 20
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model and its suffix statistics. Without a model, every URL scores `block_rate`."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels `(url, blocked)` from host keywords when no manual labels exist."""
    host_words = split(url_host("url"), "[^a-z]+")
    return pages.select(
        "url", arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    )


def train_url_classifier(
    labelled_df: DataFrame,
    training_rows: int = TRAINING_ROWS,
    trees: int = TREES,
    scratch_dir: str | None = None,
) -> UrlClassifier:
    """Train a classifier on `(url, blocked)` rows, after dropping nulls and duplicates.

    Suffix statistics use all labels. The model is fitted on a hash-based sample of at most
    `training_rows` rows. If the sample is empty or has only one class, no model is fitted and the
    classifier assigns every URL the global block rate.
    """
    with working_folder(labelled_df.sparkSession, "url-labels") as temp_dir:
        labels = labelled_df.select("url", col("blocked").cast("double").alias("label"))
        labels = _with_url_parts(materialize(labels.dropna().distinct(), temp_dir))
        label_count, block_rate = labels.agg(
            count("*"), coalesce(avg("label"), lit(0.0))
        ).first()
        suffix_labels = labels.select(
            explode(array(*_SUFFIX_COLUMNS)).alias("suffix"), "label"
        )
        smoothed_rate = (F.sum("label") + _PRIOR_LABELS * block_rate) / (
            count("*") + _PRIOR_LABELS
        )
        statistics = array(smoothed_rate, log1p(count("*"))).alias("statistics")
        suffix_stats = materialize(
            suffix_labels.groupBy("suffix").agg(statistics), scratch_dir
        )

        hash_bucket = pmod(xxhash64("url", "label"), lit(max(label_count, 1)))
        sample = labels.where(hash_bucket < training_rows).orderBy(
            hash_bucket, "url", "label"
        )
        train_df = _with_features(sample.limit(training_rows), suffix_stats, block_rate)
        # Sort the bounded sample in one partition so that training is reproducible across clusters.
        train_df = train_df.repartition(1).sortWithinPartitions("url", "label")
        train_df = materialize(train_df.select("features", "label"), temp_dir)
        if train_df.select("label").distinct().count() < 2:
            return UrlClassifier(None, suffix_stats, block_rate)
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=TREE_DEPTH, stepSize=0.3, seed=0
        )
        return UrlClassifier(estimator.fit(train_df), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Mapping[str, str],
    keep: Sequence[str] = ("page_id",),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `host`, `path`, matched `rule`, `verdict` and `block_probability` of each `url`.

    `rules` maps a host and path prefix, such as `example.net/en/`, to `allow` or `block`. A rule
    matches URLs on its host or any subdomain whose path starts with that prefix. The longest rule
    takes precedence, with ties broken by the longer host. If no rule matches, `rule` is null and
    the URL is blocked if its probability exceeds `threshold`. A null URL is treated as empty.
    """
    df = _with_url_parts(
        pages.select(
            struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("page"), "url"
        )
    )
    probability = lit(classifier.block_rate)
    if classifier.trees:
        features = _with_features(df, classifier.suffixes, classifier.block_rate)
        df = classifier.trees.transform(features)
        probability = vector_to_array("probability")[1]
    df = df.withColumns(
        {"fitting": _longest_matching_rule(rules), "block_probability": probability}
    )
    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    verdict_cols = {
        "rule": col("fitting.rule"),
        "verdict": coalesce("fitting.verdict", prediction),
    }
    return df.withColumns(verdict_cols).select("page.*", *_RESULT_COLUMNS)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        if not slash or rules[rule] not in ("allow", "block"):
            raise ValueError(
                f"rule {rule!r} needs a path and the verdict allow or block"
            )
        in_domain = concat(lit("."), "host").endswith(lower_ascii(lit(f".{host}")))
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        return when(in_domain & col("path").startswith(slash + path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Add URL component columns. The suffixes are the top-level domain and the file extension."""
    host, path = url_host("url"), url_path("url")
    file_name = substring_index(path, "/", -1)
    extension = when(
        file_name.contains("."), substring_index(file_name, ".", -1)
    ).otherwise("")
    return df.withColumns(
        {
            "url": coalesce("url", lit("")),
            "host": host,
            "path": path,
            "query": url_query("url"),
            "host_suffix": concat(lit("."), substring_index(host, ".", -1)),
            "path_suffix": concat(lit("/"), lower_ascii(extension)),
        }
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    def count_matches(part: str, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    parts = ("url", "host", "path")
    lexical_features = [
        *(length(part) for part in parts),
        *(
            count_matches(part, "[0-9]") / greatest(length(part), lit(1))
            for part in parts
        ),
        *(_entropy(part) for part in parts),
        count_matches("host", "[^.]+"),
        count_matches("path", "[^/]+"),
        count_matches("query", "[^&]+"),
        count_matches("host", "[^a-z0-9.]"),
    ]
    suffix_features = []
    for suffix_col in _SUFFIX_COLUMNS:
        df = df.join(
            suffix_stats.toDF(suffix_col, f"{suffix_col}_statistics"),
            suffix_col,
            "left",
        )
        suffix_features.append(
            coalesce(f"{suffix_col}_statistics", lit([block_rate, 0.0]))
        )
    return df.withColumn(
        "features", array_to_vector(concat(array(*lexical_features), *suffix_features))
    )


def _entropy(text_col: str) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text_col, char)) / length(text_col)
        return acc - coalesce(probability * log2(probability), lit(0.0))

    distinct_chars = array_remove(array_distinct(split(text_col, "")), "")
    return aggregate(distinct_chars, lit(0.0), add_entropy_term)
