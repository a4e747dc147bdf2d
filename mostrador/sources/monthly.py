"""Tables stored month by month, in which a write replaces only the months it holds.

Each write adds a folder with one part per month and then one log record that names
those months.  A reader takes every month from the last record that names it, so a
write is seen whole or not at all and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .files import filesystem, path_exists

LOG_SCHEMA = "version bigint, folder string, months array<string>"
# The part that holds rows without a date.
UNDATED = "none"


def month_of(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


class MonthlyTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str, date: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.date = date

    def write(self, df: DataFrame) -> list[str]:
        """Replace the months of ``df``; returns them.  Large months are spread over several tasks."""
        name = f"rows-{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schema).columns
        dated = df.select(*columns, month_of(F.col(self.date)).alias("month"))
        dated.hint("rebalance", "month").write.partitionBy("month").parquet(f"{self.folder}/{name}")
        fs, path = filesystem(self.spark, f"{self.folder}/{name}")
        parts = [part.getPath().getName() for part in fs.listStatus(path)]
        months = sorted(part.removeprefix("month=") for part in parts if part.startswith("month="))
        version = max((r["version"] for r in self._log()), default=0) + 1
        record = self.spark.createDataFrame([(version, name, months)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.folder}/_months")
        return months

    def _log(self) -> list[Row]:
        """One record per write."""
        if not path_exists(self.spark, f"{self.folder}/_months"):
            return []
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self.folder}/_months").collect()

    def parts(self) -> dict[str, str]:
        """The folder that holds each month's current rows."""
        ordered = sorted(self._log(), key=lambda r: r["version"])
        return {month: f"{self.folder}/{r['folder']}/month={month}" for r in ordered for month in r["months"]}

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """All rows, or those of the given months."""
        paths = [path for month, path in self.parts().items() if months is None or month in months]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
