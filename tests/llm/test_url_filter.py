import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cohortlake.llm.queries import URL_RULES, url_verdicts
from cohortlake.llm.url_filter import (
    _entropy,
    classify_urls,
    label_by_host_words,
    train_url_classifier,
)
from cohortlake.sources.metadata import metadata_frame
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import assert_rows, read_rows

LONG_PATH = "/en/" + "é7" * 50_000
MATCHED_URLS = {
    "https://WWW.Example.NET/en/A?b=/c#d": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://counterexample.net/en/": ("counterexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://a.example.com/de/?u=http://b.org/fr/": (
        "a.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://É.example.org/fr/\nx": ("É.example.org", "/fr/\nx", "org/fr/", "allow"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
}
UNMATCHED_URLS = {
    None: ("", ""),
    "": ("", ""),
    "example.net/de/": ("", ""),
    "http://example.net": ("example.net", ""),
    "http://example.net?x=/de/": ("example.net", ""),
    "http://example.net:80/de/": ("example.net:80", "/de/"),
    "http://example.planet/": ("example.planet", "/"),
    "file:///net/": ("", "/net/"),
}


def generate_labelled_urls(spark, seed, count):
    """Generate labelled URLs. Blocked URLs have a high-entropy host, many query parameters, or a distinct TLD."""
    rng = random.Random(seed)

    def generate_row(category):
        name = "".join(
            rng.choices(["ba", "ko", "mi", "len", "tur"], k=rng.randint(2, 5))
        )
        name = (
            "".join(rng.choices("bcxz0123456789", k=len(name) + 2))
            if category == 0
            else name
        )
        query = "&".join(
            f"p{i}=a" for i in range(rng.randint(0, 2) + 4 * (category == 1))
        )
        tld = "invalid" if category == 2 else "example"
        return (
            f"https://{name}.{tld}{'/news' * rng.randint(1, 4)}.html?{query}",
            category < 3,
        )

    rows = [generate_row(rng.randrange(9)) for _ in range(count)]
    return metadata_frame(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def classifier(spark):
    edge_cases_df = metadata_frame(
        spark, [(None, True), ("x", None), ("", False)], "u string, b boolean"
    )
    labelled_df = generate_labelled_urls(spark, 0, 1500).union(edge_cases_df)
    return train_url_classifier(
        with_conflicting_columns(labelled_df, "label"), training_rows=700, trees=5
    )


def test_classifier_is_accurate_on_held_out_urls(spark, classifier):
    classified_df = classify_urls(
        generate_labelled_urls(spark, 1, 600), classifier, {}, keep=["blocked"]
    )
    assert (
        classified_df.where(col("blocked") == (col("verdict") == "block")).count()
        >= 0.97 * 600
    )


def test_suffix_statistics_are_not_limited_to_training_sample(spark, classifier):
    distinct_count = generate_labelled_urls(spark, 0, 1500).distinct().count()
    suffix_stats = dict(classifier.suffixes.collect())
    assert (
        suffix_stats["/html"][1] == pytest.approx(math.log1p(distinct_count))
        and distinct_count > 1000
    )
    assert suffix_stats[".invalid"][0] > 0.9 > 0.4 > suffix_stats[".example"][0]


def test_matching_rules_override_classifier_and_all_rows_are_classified(
    spark, classifier
):
    urls = [*MATCHED_URLS, *UNMATCHED_URLS]
    pages_df = metadata_frame(
        spark, [(None, url) for url in urls * 2], "page_id bigint, url string"
    )
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "features", "probability"
    )
    results = classify_urls(
        pages_df, classifier, URL_RULES, keep=["url", "features", "host"]
    ).collect()
    assert Counter(row.url for row in results) == Counter(urls * 2)
    for row in results:
        predicted = "block" if row.block_probability > 0.5 else "allow"
        expected = MATCHED_URLS.get(row.url) or (
            *UNMATCHED_URLS[row.url],
            None,
            predicted,
        )
        assert row[1:6] == ("unrelated", *expected)


def test_single_class_training_predicts_that_class_and_longer_host_breaks_rule_ties(
    spark,
):
    pages_df = metadata_frame(
        spark, [(1, "x://a.test/b/c"), (2, "y")], "page_id int, url string"
    )
    block_all_classifier = train_url_classifier(
        pages_df.withColumn("blocked", lit(True))
    )
    classified_df = classify_urls(
        pages_df, block_all_classifier, {"test/b/": "block", "A.test/": "allow"}
    )
    assert_rows(
        classified_df.select("rule", "verdict"), [("A.test/", "allow"), (None, "block")]
    )
    with pytest.raises(ValueError, match="needs a path"):
        classify_urls(pages_df, block_all_classifier, {"test": "block"})


def test_entropy_is_in_bits_per_character(spark):
    texts_df = metadata_frame(spark, zip(["", "aaa", "a🙂", "aabc"]), "text string")
    assert [row[0] for row in texts_df.select(_entropy("text")).collect()] == [
        0,
        0,
        1,
        1.5,
    ]


def test_classifies_all_pages_and_blocks_flagged_hosts(spark, medium_dir):
    pages = read_rows(medium_dir, "pages")
    results = collect_by_id(url_verdicts(spark, medium_dir), "page_id")
    urls_df = metadata_frame(spark, [(page["url"],) for page in pages], "url string")
    labels = dict(label_by_host_words(urls_df).collect())
    unmatched_pages = [page for page in pages if results[page["page_id"]].rule is None]
    outcomes = {
        (labels[page["url"]], results[page["page_id"]].verdict)
        for page in unmatched_pages
    }
    assert len(results) == len(pages) and outcomes == {
        (True, "block"),
        (False, "allow"),
    }
