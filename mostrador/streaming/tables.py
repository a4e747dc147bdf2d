"""Stored tables fed by streaming micro-batches.

Each micro-batch writes into a fresh folder and then appends a commit record
to the table's log.  Readers take, for every batch id, one committed folder, and
read all of them in a single scan, so:

* a batch replayed after a restart (same id, same rows) replaces nothing
  visible: both attempts hold identical rows and only one is read;
* a write cut off before its commit record is never read;
* nothing is deleted by the job.

``AppendTable`` reads the rows of all batches.  ``KeyedTable`` keeps, for each key,
the row from the highest batch id (merge on read); batch ``-1`` can hold an initial
snapshot.  Every ``snapshot_every`` batches a table stores its current rows, and readers
start from there, so reading does not slow down with the table's age.  An ``AppendTable``
does so only if it is told to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import path_exists

LOG = "_batches"
LOG_SCHEMA = "batch_id bigint, folder string, snapshot boolean"


class AppendTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str, snapshot_every: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.snapshot_every = snapshot_every

    @property
    def log_path(self) -> str:
        return f"{self.folder}/{LOG}"

    def _commit(self, df: DataFrame, batch_id: int, snapshot: bool) -> None:
        attempt = f"{'snapshot' if snapshot else 'batch'}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{attempt}")
        record = self.spark.createDataFrame([(int(batch_id), attempt, snapshot)], LOG_SCHEMA)
        record.coalesce(1).write.mode("append").json(self.log_path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self._commit(df.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")), batch_id, snapshot=False)
        if self.snapshot_every and len(self.batches()) > self.snapshot_every:
            self._commit(self._latest(), batch_id, snapshot=True)

    def batches(self, before: int | None = None) -> list[tuple[int, str]]:
        """Batch ids and folders to read: the last snapshot, if any, and the batches after it."""
        if not path_exists(self.spark, self.log_path):
            return []
        records = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
        seen = [r for r in records if before is None or r["batch_id"] < before]
        snapshots = {r["batch_id"]: r["folder"] for r in seen if r["snapshot"]}
        start = max(snapshots, default=None)
        later = {r["batch_id"]: r["folder"] for r in seen if not r["snapshot"] and (start is None or r["batch_id"] > start)}
        return ([] if start is None else [(start, snapshots[start])]) + sorted(later.items())

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before one, with their batch ids in ``_batch``."""
        schema = f"{self.schema}, _batch bigint"
        paths = [f"{self.folder}/{folder}" for _, folder in self.batches(before)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _latest(self, before: int | None = None) -> DataFrame:
        return self.read(before)


class KeyedTable(AppendTable):
    def __init__(self, spark: SparkSession, folder: str, schema: str, key: list[str], snapshot_every: int = 20):
        super().__init__(spark, folder, schema, snapshot_every)
        self.key = key

    def _latest(self, before: int | None = None) -> DataFrame:
        rows = self.read(before)
        newest = F.max_by(F.struct(*rows.columns), "_batch").alias("row")
        return rows.groupBy(*[F.col(c).alias(f"_key_{c}") for c in self.key]).agg(newest).select("row.*")

    def current(self, before: int | None = None) -> DataFrame:
        """One row per key: the one written by the highest batch id (below ``before``, if given)."""
        return self._latest(before).drop("_batch")
