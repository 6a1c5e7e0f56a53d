"""URL parsing expressions. Each returns an empty string for null or for input without `://`."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from cohortlake.llm.words import lower_ascii

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)
