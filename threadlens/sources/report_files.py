"""CSV reports, written by the executors and published atomically as a set."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.cluster import run_concurrently
from threadlens.sources import files

logger = logging.getLogger(__name__)

# Use standard quoting and disable trimming so that any title round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as `""`. The reader distinguishes the two
# only if `nullValue` is a non-empty sentinel.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0null\0"}

_SET_PREFIX = "set-"


class ReportFolder:
    """Versioned sets of named reports, stored in folders `set-000001`, `set-000002` and so on.

    A folder gets its final name only after all its reports are written. The highest number is
    therefore always the current set, superseding all earlier ones, and any tool can find it by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = path.rstrip("/")

    def write(self, reports: Mapping[str, DataFrame]) -> None:
        """Write a new set, saving each report as CSV with a header in a folder named after it."""

        def write_set(folder: str) -> None:
            def write_report(name: str) -> None:
                reports[name].write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}")

            run_concurrently(self._spark, write_report, reports)
            schemas = {
                name: report_df.schema.jsonValue()
                for name, report_df in reports.items()
            }
            files.write_json(self._spark, f"{folder}/_schemas.json", schemas)

        files.write_folder_atomically(
            self._spark, self._root, _set_name(self._newest() + 1), write_set
        )
        logger.info("wrote %d reports to %s", len(reports), self.location())

    def location(self) -> str:
        """Return the path of the current set. Raises `FileNotFoundError` if there is none."""
        if not (version := self._newest()):
            raise FileNotFoundError(f"no reports have been written to {self._root}")
        return f"{self._root}/{_set_name(version)}"

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the named reports (default: all) from the current set, using their saved schemas."""
        folder = self.location()
        schemas = files.read_json(self._spark, f"{folder}/_schemas.json")
        return {
            name: self._spark.read.options(**_CSV_READ_OPTIONS)
            .schema(StructType.fromJson(schemas[name]))
            .csv(f"{folder}/{name}")
            for name in names or schemas
        }

    def _newest(self) -> int:
        versions = filter(
            str.isdecimal,
            files.list_name_suffixes(self._spark, self._root, _SET_PREFIX),
        )
        return max(map(int, versions), default=0)


def _set_name(version: int) -> str:
    return f"{_SET_PREFIX}{version:06d}"
