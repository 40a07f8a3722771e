"""Path utilities backed by the same Hadoop file systems that Spark uses for reads and writes."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from riskframe.errors import InputError

# File and directory names that Spark creates for tables (including interrupted writes), models and pipelines.
_SPARK_FILE = re.compile(
    r"\.?(_SUCCESS|part-\d{5,}(-[0-9a-f-]{36}[-.]c\d{3,}(\.\w+)+)?)(\.crc)?"
)
_SPARK_FOLDER = re.compile(
    r"\w+=.*|data|metadata|treesMetadata|stages|\d+_[A-Za-z]+_[0-9a-f]{12}"
    r"|_temporary|\d+|(task|attempt)_\d+_\w+|\.spark-staging-[0-9a-f-]+"
)


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path of a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, location)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at a path or glob pattern. Raise ``InputError`` if nothing matches."""
    file_system, path = resolve_path(spark, location)
    if not (matches := file_system.globStatus(path)):
        raise InputError(f"There is nothing at {location}.")
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Detect Parquet from the extension of the path or, for a directory, of its first data file."""
    if location.endswith(".parquet"):
        return True
    file_system, path = resolve_path(spark, location)
    if not file_system.isDirectory(path):
        return False
    files = file_system.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name.endswith(".parquet")
    return False


def require_replaceable(spark: SparkSession, location: str) -> str:
    """Return the location if it is missing, empty or contains only Spark output; otherwise raise ``InputError``.

    Writes overwrite the destination, so this check prevents data loss from a mistyped path.
    """
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path) or _contains_only_spark_output(file_system, path):
        return location
    raise InputError(
        f"{location} holds files that are not an earlier output; choose another location."
    )


def _contains_only_spark_output(file_system: JavaObject, path: JavaObject) -> bool:
    return all(
        (
            _SPARK_FOLDER.fullmatch(entry.getPath().getName())
            and _contains_only_spark_output(file_system, entry.getPath())
            if entry.isDirectory()
            else _SPARK_FILE.fullmatch(entry.getPath().getName())
        )
        for entry in file_system.listStatus(path)
    )
