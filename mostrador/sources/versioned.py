"""Tables replaced by writing new versions instead of overwriting.

``write`` stores a DataFrame in a new folder ``<table>/version=<n>-<id>``
and, once that write has succeeded, appends a record to the table's version
log.  ``current`` reads the newest recorded version.  Replacing a table
therefore never deletes anything: readers switch to the new version
atomically with the log record, a write cut off before its record is never
read, and older versions stay until a retention policy outside the job
removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .files import path_exists

LOG = "_versions"
LOG_SCHEMA = "version bigint, folder string, rows bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.folder}/{LOG}"

    def versions(self) -> list[tuple[int, str, int]]:
        if not path_exists(self.spark, self.log_path):
            return []
        rows = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
        return sorted((int(r["version"]), r["folder"], int(r["rows"])) for r in rows)

    def write(self, df: DataFrame, fmt: str = "parquet") -> int:
        """Store ``df`` as the newest version; returns the rows written."""
        version = max((number for number, _, _ in self.versions()), default=0) + 1
        name = f"version={version}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).save(f"{self.folder}/{name}")
        rows = int(obs.get["rows"])
        record = self.spark.createDataFrame([(version, name, rows)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_path)
        return rows

    def current_path(self) -> str | None:
        found = self.versions()
        return f"{self.folder}/{found[-1][1]}" if found else None

    def current(self, fmt: str = "parquet") -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no version of {self.folder} has been written")
        return self.spark.read.format(fmt).load(path)
