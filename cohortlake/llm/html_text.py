"""Extract the main content of a web page by comparing it with its neighbours in URL order.

Pages from the same host and section share a template, so lines they have in common, in the same
order, are treated as boilerplate. Boilerplate that varies between pages, such as adverts, cannot be
detected this way and is filtered out beforehand based on its markup.
"""

import os.path
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    size,
    struct,
    xxhash64,
)

from cohortlake.llm.alignment import longest_common_subsequence
from cohortlake.llm.batches import passthrough_columns, map_texts
from cohortlake.llm.html_lines import Line, page_lines
from cohortlake.llm.numbering import with_global_row_number
from cohortlake.llm.urls import url_host, url_path
from cohortlake.sources.scratch import materialize, working_folder

# Template lines must appear in this many neighbours, chosen from this many candidates on each side.
COMPARISON_PAGES = 2
# Sorted pages are compared in buckets (`run`) of this size, so a large host spans many tasks.
RUN_PAGES = 64


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    folder: str | None = None,
) -> DataFrame:
    """Extract each page's article from `html` into `text`, one whitespace-normalised line per block.

    Lines shared with neighbouring pages are removed, except for prose (paragraphs, headings, etc.)
    inside the article, which other articles may legitimately repeat. The article is the smallest
    container holding most of the page's unique text. If the page has a unique headline, the
    container must include it, and everything outside is removed too, even unique text like comments.

    Pages on one host with identical lines are deduplicated to the first URL for comparison, and all
    have the same template lines removed. A neighbour containing all of a page's lines is skipped.
    A page with no usable neighbours, such as one without a host, is cleaned using only its markup.
    Null HTML produces empty text.
    """
    join_key = struct("url", xxhash64("html").alias("digest")).alias("key")
    keyed_pages = pages.select(
        join_key, "html", struct(*passthrough_columns(keep, ["text"])).alias("page")
    )
    with working_folder(pages.sparkSession, "page-lines") as temp_folder:
        template_lines = materialize(
            _find_shared_lines(keyed_pages, temp_folder), folder
        )

    def extract_articles(htmls: pa.Array, template_indices: pa.Array) -> tuple:
        return (
            list(
                map(_extract_article, _parse_pages(htmls), template_indices.to_pylist())
            ),
        )

    joined = keyed_pages.join(template_lines, "key", "left")
    texts = map_texts(
        joined, extract_articles, "text string", ["page"], "html", ["shared"]
    )
    return texts.select("page.*", "text")


def _parse_pages(htmls: pa.Array) -> Iterator[list[Line]]:
    return (page_lines(html.decode(errors="replace")) for html in htmls.to_pylist())


def _find_shared_lines(keyed_pages: DataFrame, folder: str) -> DataFrame:
    """Return the `key` and template line indices (`shared`) of each page that has template lines.

    Only line hashes are sorted and compared, so the HTML itself is not shuffled.
    """

    def hash_lines(htmls: pa.Array) -> tuple:
        texts = (
            (line.text.encode() for line in lines) for lines in _parse_pages(htmls)
        )
        return (
            [[xxhash.xxh3_64_intdigest(text) >> 1 for text in page] for page in texts],
        )

    with_url_parts = keyed_pages.withColumns(
        {"host": url_host("key.url"), "path": url_path("key.url")}
    )
    with_url_parts = with_url_parts.where(col("host") != "")
    sort_cols = ["host", "path", "key"]
    hashed = map_texts(
        with_url_parts, hash_lines, "lines array<bigint>", sort_cols, "html"
    )
    hashed = materialize(hashed.where(size("lines") > 0).distinct(), folder)

    # Deduplicate pages so that copies don't displace useful neighbours from the comparison window.
    dedup_cols = ["host", "lines"]
    first_pages = hashed.groupBy(*dedup_cols).agg(
        F.min(struct("path", "key")).alias("first")
    )
    deduplicated = materialize(first_pages.select(*dedup_cols, "first.*"), folder)

    # Replicate pages near a bucket boundary into the adjacent bucket.
    bucket_ids = [
        expr(f"(number + {offset}) div {RUN_PAGES}")
        for offset in (0, -COMPARISON_PAGES, COMPARISON_PAGES)
    ]
    replicated = with_global_row_number(deduplicated, sort_cols, folder).withColumn(
        "run", explode(array_distinct(array(*bucket_ids)))
    )
    window = (
        Window.partitionBy("run", "host")
        .orderBy("number")
        .rowsBetween(-COMPARISON_PAGES, COMPARISON_PAGES)
    )
    neighbours = collect_list(struct("number", "path", "lines")).over(window)
    with_neighbours = replicated.withColumn("neighbours", neighbours).where(
        col("run") == bucket_ids[0]
    )
    template_indices = arrow_udf(_align_pages, "array<int>").asNondeterministic()(
        "number", "neighbours"
    )
    template_lines = with_neighbours.select(
        *dedup_cols, template_indices.alias("shared")
    ).where(size("shared") > 0)
    return hashed.join(template_lines, dedup_cols).select("key", "shared")


def _align_pages(numbers: pa.Array, neighbours: pa.Array) -> pa.Array:
    neighbour_lists = (page_neighbours.as_py() for page_neighbours in neighbours)
    return pa.array(
        map(_find_template_line_indices, numbers.to_pylist(), neighbour_lists),
        pa.list_(pa.int32()),
    )


def _find_template_line_indices(number: int, nearby: list[dict]) -> list[int]:
    """Return the indices of lines in page `number` that align with all its nearest usable neighbours."""
    page = next(other for other in nearby if other["number"] == number)

    def url_distance(other: dict) -> tuple:
        prefix = os.path.commonprefix([page["path"], other["path"]])
        # The same path with different query parameters is often the same article, so rank it last.
        return (
            other["path"] == page["path"],
            -len(prefix),
            abs(other["number"] - number),
        )

    alignments = []
    for other in sorted(nearby, key=url_distance):
        if len(alignments) < COMPARISON_PAGES:
            common_indices = longest_common_subsequence(page["lines"], other["lines"])
            if len(common_indices) < len(page["lines"]):
                alignments.append(set(common_indices))
    return sorted(set.intersection(*alignments)) if alignments else []


def _extract_article(lines: list[Line], shared_places: list[int] | None) -> str:
    template_indices = set(shared_places or ())
    content_lengths = {
        i: len(line.text) for i, line in enumerate(lines) if i not in template_indices
    }
    if not content_lengths:
        return ""
    headline_index = next((i for i in content_lengths if lines[i].tag == "h1"), None)
    body_range = _find_content_container(
        lines,
        (
            max(content_lengths, key=content_lengths.get)
            if headline_index is None
            else headline_index
        ),
        content_lengths,
    )
    # If the container spans the whole page, use the range between the first and last unique lines.
    content_range = (
        body_range
        if len(body_range) < len(lines)
        else range(min(content_lengths), max(content_lengths))
    )
    return "\n".join(
        lines[i].text
        for i in (range(len(lines)) if headline_index is None else body_range)
        if i in content_lengths
        or lines[i].is_prose
        and (lines[i].in_article or i in content_range)
    )


def _find_content_container(
    lines: list[Line], anchor: int, content_lengths: dict[int, int]
) -> range:
    """Return the line range of the smallest container around `anchor` with most of the unique text."""
    start = anchor
    end = anchor + 1
    covered_chars = content_lengths[anchor]
    total_chars = sum(content_lengths.values())
    for depth in range(lines[anchor].depth, -1, -1):
        while start > 0 and lines[start].joint_depth >= depth:
            start -= 1
            covered_chars += content_lengths.get(start, 0)
        while end < len(lines) and lines[end].joint_depth >= depth:
            covered_chars += content_lengths.get(end, 0)
            end += 1
        if 2 * covered_chars > total_chars and end - start > 1:
            break
    return range(start, end)
