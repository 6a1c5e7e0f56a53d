"""Column expressions for parsing storage paths."""

from pyspark.sql import Column
from pyspark.sql.functions import char_length, left, substring_index, when

# File name pattern for a table's data files.
DATA_FILE_GLOB = "part-*.parquet"


def basename(path: Column) -> Column:
    """Return the substring after the last slash."""
    return substring_index(path, "/", -1)


def parent(path: Column) -> Column:
    """Return the substring before the last slash, or null if there is no slash."""
    length = char_length(path) - char_length(basename(path)) - 1
    return when(path.contains("/"), left(path, length))


def before_first_dot(file_name: Column) -> Column:
    """Return the file name up to the first dot, which is used as the target table name."""
    return substring_index(file_name, ".", 1)


def is_data_file(path: Column) -> Column:
    """Check whether the file name matches `DATA_FILE_GLOB` (case-sensitive)."""
    return basename(path).like(DATA_FILE_GLOB.replace("*", "%"))
