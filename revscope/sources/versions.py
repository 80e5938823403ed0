"""A published table that is replaced as a whole, in one step.

Every version of the table has its own folder. A log next to them names the
versions in order, and readers take the last one named. A new version is
written in full before one small file adds it to the log, so a stop at any
moment leaves the old table or the new one, and readers never see a part.

    <path>/versions/<id>/...   the rows of one version
    <path>/log/...             (number, version)

Older versions stay, since queries may still be reading them. One job at a
time may publish to a path.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOG = "number bigint, version string"


class PublishedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current(self) -> tuple[int, str] | None:
        """(number, version) of the table as published, or None before the first time."""
        try:
            log = self.spark.read.schema(_LOG).parquet(f"{self.path}/log")
            return max((tuple(row) for row in log.collect()), default=None)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self) -> DataFrame:
        now = self.current()
        if now is None:
            raise FileNotFoundError(f"nothing is published under {self.path}")
        return self.spark.read.parquet(f"{self.path}/versions/{now[1]}")

    def publish(self, rows: DataFrame) -> DataFrame:
        """Replace the table by `rows`, which may come from the table itself; returns it as published."""
        number, version = (self.current() or (0, ""))[0] + 1, uuid4().hex
        rows.write.parquet(f"{self.path}/versions/{version}")
        self.spark.createDataFrame([(number, version)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return self.spark.read.parquet(f"{self.path}/versions/{version}")
