"""A small table that is replaced atomically, so readers never see it empty or partially written."""

import re
from collections import deque

from pyspark.sql import DataFrame, SparkSession

from riskframe.locations import exists, list_directory, resolve_path

# A version is retained for in-flight readers until this many newer versions have been committed.
RETAINED_VERSIONS = 3


class VersionedTable:
    """Parquet tables ``v1``, ``v2``, ... in one directory. The highest version with a ``_SUCCESS`` marker is current.

    A writer deletes only the versions it wrote, so each job run leaves its last few versions behind.
    """

    def __init__(self, location: str):
        self._location = location
        self._written = deque()

    def current(self, spark: SparkSession) -> str | None:
        """Return the path of the latest committed version, or None if there is none yet."""
        paths_newest_first = (
            f"{self._location}/v{version}"
            for version in sorted(self._numbers(spark), reverse=True)
        )
        return next(
            (path for path in paths_newest_first if exists(spark, f"{path}/_SUCCESS")),
            None,
        )

    def publish(self, df: DataFrame) -> None:
        """Write the next version. It becomes current only when Spark writes the final ``_SUCCESS`` marker."""
        spark = df.sparkSession
        version_path = f"{self._location}/v{max(self._numbers(spark), default=0) + 1}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("errorifexists").parquet(version_path)
        self._written.append(resolve_path(spark, version_path))
        if len(self._written) > RETAINED_VERSIONS:
            file_system, path = self._written.popleft()
            file_system.delete(path, True)

    def _numbers(self, spark: SparkSession) -> list[int]:
        return [
            int(name[1:])
            for name in list_directory(spark, self._location)
            if re.fullmatch("v[0-9]+", name)
        ]
