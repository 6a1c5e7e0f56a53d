"""List folders, move files, and read and write small text files on any Hadoop file system."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Separators, glob syntax, control characters, and the prefixes that hide a file from Spark.
_UNSAFE_NAME_CHARS = re.compile(r"[%/\\:*?\[\]{}\x00-\x1f]|\A[._]")
# Characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPE_CHARS = re.compile(r"""["#%'*/:=?\[\\\]^{\x01-\x1f\x7f]""")
_GLOB_METACHARS = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class DirectoryEntry:
    """A file or folder directly inside a listed folder."""

    name: str
    is_folder: bool

    def partition_value(self, column: str) -> str | None:
        """Return the partition value, or None if this is not a partition folder for `column`."""
        key, _, value = self.name.partition("=")
        return unquote(value) if self.is_folder and key == column and value else None


def join_path(folder: str, *parts: str) -> str:
    return "/".join((folder.rstrip("/"), *parts))


def child_path(folder: str, name: str) -> str:
    """Build the path of a direct child of `folder` from an untrusted `name`.

    Unsafe characters are percent-encoded, so the path cannot refer to the folder itself, escape it
    or match multiple files.
    """
    if not name:
        raise ValueError(f"an entry of {folder} needs a name")
    return join_path(folder, _UNSAFE_NAME_CHARS.sub(_percent_encode, name))


def partition_path(folder: str, column: str, value: str | int) -> str:
    """Return the path that Spark writes to for the partition `column=value`."""
    return join_path(
        folder, f"{column}={_PARTITION_ESCAPE_CHARS.sub(_percent_encode, str(value))}"
    )


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def literal_path(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return _GLOB_METACHARS.sub(r"\\\g<0>", path)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark reports it."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create folder {path}")


def list_folder(spark: SparkSession, path: str) -> list[DirectoryEntry]:
    """Return a folder's entries sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    entries = (
        DirectoryEntry(status.getPath().getName(), status.isDirectory())
        for status in statuses
    )
    return sorted(entries, key=lambda entry: entry.name)


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the relative path, size and modification time (ms) of files in `folder`.

    Unlike Spark's readers, this includes empty and hidden files.
    """
    fs, hadoop_path = resolve(spark, folder)
    pending = [("", hadoop_path)]
    while pending:
        prefix, hadoop_path = pending.pop()
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isDirectory():
                pending.append((f"{prefix}{path.getName()}/", path))
            else:
                yield prefix + path.getName(), status.getLen(), status.getModificationTime()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 file, such as a marker or a status record."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within the same file system. The target must not exist."""
    if exists(spark, target):
        raise FileExistsError(f"cannot move {path}: {target} exists")
    make_folder(spark, target.rpartition("/")[0])
    _rename(spark, path, target)


def replace_file(spark: SparkSession, path: str, new_version: str) -> None:
    """Replace a file with the fully written `new_version`, atomically if storage supports it."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        _rename(spark, new_version, path)
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(resolve(spark, new_version)[1], hadoop_path, options)


def _rename(spark: SparkSession, path: str, target: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    if not fs.rename(hadoop_path, resolve(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")
