"""Load the operational tables from delimited text files, whole or not at all.

Each file is read with its declared schema by position, validated against
the rows already stored, and appended only when it breaks no rule.  Appends
are made restartable with a commit log:

* every attempt writes into a new folder ``<store>/<table>/load=<attempt>``;
* after that write succeeds, a commit record naming the source file's
  fingerprint and the folder is appended to ``<store>/_commits``;
* a stored table is the union of its committed folders only, so a write
  cut off part way leaves no visible rows, and a rerun skips every file
  already committed.

Nothing is deleted: an abandoned folder from an interrupted attempt is
simply never read.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.concurrent import run_together
from ..schemas import LOAD_LEVELS, MONEY_LIMIT, TABLES
from .records import whole_records
from .tables import LENIENT_DATES, conform, date_text, empty_table

CORRUPT = "_corrupt_record"
# Text no field holds: an unquoted empty field reads as this (then NULL),
# while a quoted empty field stays an empty string.
NULL_SENTINEL = "\u0000null\u0000"
COMMITS = "_commits"


@dataclass(frozen=True)
class ManifestEntry:
    table: str
    level: int
    file: str


def default_manifest(folder: str, extension: str = "csv") -> list[ManifestEntry]:
    """The twelve tables in dependency order, one ``<table>.<extension>`` file each."""
    ordered = sorted(LOAD_LEVELS.items(), key=lambda kv: kv[1])
    return [ManifestEntry(t, lvl, f"{folder.rstrip('/')}/{t}.{extension}") for t, lvl in ordered]


def filesystem(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a source file: its path, total size and newest change time."""
    fs, jpath = filesystem(spark, path)
    size, mtime = 0, 0
    for st in fs.listStatus(jpath) if fs.getFileStatus(jpath).isDirectory() else [fs.getFileStatus(jpath)]:
        size += st.getLen()
        mtime = max(mtime, st.getModificationTime())
    return hashlib.sha1(f"{path}|{size}|{mtime}".encode()).hexdigest()


def read_delimited(spark: SparkSession, path: str, table: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """Read a file as text columns bound by position, keeping malformed rows.

    With ``multiline``, quoted fields may hold line breaks.
    """
    records = whole_records(spark, path, sep) if multiline else None
    spec = TABLES[table]
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in spec.column_names]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    return (
        spark.read.schema(schema)
        .option("header", records is None)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .csv(path if records is None else records)
    )


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on over a line break: such lines have an odd number of quotes."""
    quoted = spark.read.text(path).where(F.contains("value", F.lit('"')))
    return not quoted.where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def typed(raw: DataFrame, table: str, lenient: Collection[str] = ()) -> DataFrame:
    """Declared types via ``try_cast``; ``_bad_parse`` counts values that did not parse.

    In ``lenient`` columns such values are NULL and do not count.
    """
    spec = TABLES[table]
    casts = []
    given = {}
    for c, t in spec.columns:
        if isinstance(t, T.StringType):
            casts.append(F.col(c))
            continue
        text = date_text(F.col(c)) if isinstance(t, T.DateType) else F.col(c)
        casts.append(text.try_cast(T.DecimalType(18, 2) if isinstance(t, T.DecimalType) else t).alias(c))
        if c not in lenient:
            given[c] = F.col(c).isNotNull().alias(f"_given_{c}")
    # Money has room to exceed its limit, which is checked later, yet fits a machine word.
    # Values are cast in a step of their own, so that looking at them does not cast them again.
    values = raw.select(*casts, *given.values(), F.col(CORRUPT).isNotNull().cast("int").alias("_bad_record"))
    bad_parse = sum(((F.col(f"_given_{c}") & F.col(c).isNull()).cast("int") for c in given), F.col("_bad_record"))
    return values.select(*spec.column_names, bad_parse.alias("_bad_parse"))


def read_file(spark: SparkSession, path: str, table: str, sep: str = ",") -> DataFrame:
    """A table's delimited file with its declared types; constraints are not checked.

    A delivery date that is no date is NULL.  Reading any other value that does not fit
    its type stops with an error.
    """
    raw = read_delimited(spark, path, table, sep, has_broken_lines(spark, path))
    error = F.raise_error(F.lit(f"{path} holds a value that does not fit its column in {table}"))
    readable = F.when(F.col("_bad_parse") == 0, True).otherwise(error.cast("boolean"))
    return conform(typed(raw, table, LENIENT_DATES).where(readable).drop("_bad_parse"), table)


class Store:
    """Stored operational tables kept as committed Parquet folders."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._log: list[tuple[str, str, str, int]] | None = None
        self._committing = threading.Lock()

    @property
    def commit_path(self) -> str:
        return f"{self.folder}/{COMMITS}"

    def commits(self) -> DataFrame:
        if not path_exists(self.spark, self.commit_path):
            return self.spark.createDataFrame([], "table string, file_id string, folder string, rows bigint")
        return self.spark.read.json(self.commit_path, schema="table string, file_id string, folder string, rows bigint")

    def read_log(self) -> list[tuple[str, str, str, int]]:
        # The commit log holds one short record per loaded file: read it once.
        if self._log is None:
            self._log = [
                (r["table"], r["file_id"], r["folder"], int(r["rows"])) for r in self.commits().collect()
            ]
        return self._log

    def committed(self, table: str) -> list[tuple[str, str, int]]:
        return [(fid, folder, rows) for t, fid, folder, rows in self.read_log() if t == table]

    def table(self, table: str) -> DataFrame:
        folders = sorted({f for _, f, _ in self.committed(table)})
        if not folders:
            return empty_table(self.spark, table)
        return self.spark.read.schema(TABLES[table].schema).parquet(*[f"{self.folder}/{table}/{f}" for f in folders])

    def append(self, table: str, file_id: str, df: DataFrame) -> int:
        attempt = f"load={uuid.uuid4().hex}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.folder}/{table}/{attempt}")
        rows = int(obs.get["rows"])
        record = self.spark.createDataFrame(
            [(table, file_id, attempt, rows)], "table string, file_id string, folder string, rows bigint"
        )
        # Spark allows one writer at a time to append to a folder.
        with self._committing:
            record.coalesce(1).write.mode("append").json(self.commit_path)
            if self._log is not None:
                self._log.append((table, file_id, attempt, rows))
        return rows


def violations(batch: DataFrame, table: str, store: Store) -> DataFrame:
    """Frame whose column sums count every rule the batch breaks against the store."""
    spec = TABLES[table]
    checks = [F.sum("_bad_parse").alias("unparsable"), F.count_if(F.col(spec.key).isNull()).alias("null_key")]
    checks += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.required]
    checks += [F.count_if(F.length(c) > n).alias(f"long_{c}") for c, n in spec.max_length.items()]
    checks += [F.count_if(F.abs(F.col(c)) >= MONEY_LIMIT).alias(f"overflow_{c}") for c in spec.money]
    extra = []
    for col in [spec.key, *spec.unique]:
        values = batch.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        extra.append(values.agg(F.count_if(F.col("n") > 1).alias(f"repeat_{col}")))
        if not store.committed(table):
            continue
        # The batch's values go to the stored rows, not the other way round.
        taken = store.table(table).select(col).join(values, col, "left_semi")
        extra.append(taken.agg(F.count(F.lit(1)).alias(f"taken_{col}")))
    for fk in spec.foreign_keys:
        if not store.committed(fk.parent):
            checks.append(F.count_if(F.col(fk.column).isNotNull()).alias(f"orphan_{fk.column}"))
            continue
        used = batch.select(fk.column).where(F.col(fk.column).isNotNull()).distinct()
        parents = store.table(fk.parent).select(F.col(fk.parent_column).alias(fk.column)).join(used, fk.column, "left_semi")
        extra.append(used.join(parents, fk.column, "left_anti").agg(F.count(F.lit(1)).alias(f"orphan_{fk.column}")))
    counts = batch.agg(*checks)
    for e in extra:
        counts = counts.unionByName(e, allowMissingColumns=True)
    return counts


def _total(counts: DataFrame) -> int:
    summed = counts.agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in counts.columns]).collect()[0]
    return int(sum(v or 0 for v in summed))


def independent_runs(manifest: list[ManifestEntry]) -> list[list[ManifestEntry]]:
    """The entries by level, cut into runs in which no table repeats or refers to another one."""
    parents = lambda table: {fk.parent for fk in TABLES[table].foreign_keys}
    runs: list[list[ManifestEntry]] = [[]]
    for entry in sorted(manifest, key=lambda e: e.level):
        before = {e.table for e in runs[-1]}
        referring = {p for table in before for p in parents(table)}
        if entry.table in before | referring or parents(entry.table) & before:
            runs.append([])
        runs[-1].append(entry)
    return runs


def load_operational_files(
    spark: SparkSession,
    manifest: list[ManifestEntry],
    store_folder: str,
    sep: str = ",",
    multiline: bool | None = None,
) -> DataFrame:
    """Load every manifest entry, parents first; one (table, level, status, rows) row each.

    ``status`` is ``loaded`` (appended now or by an earlier run of the same
    file), ``rejected`` (nothing appended) or ``skipped`` (file absent).  Files of tables
    that do not refer to each other are loaded at the same time.
    ``multiline`` says whether quoted fields may hold line breaks; by default each
    file is looked through for them, since files without any are read in parallel.
    """
    store = Store(spark, store_folder)
    store.read_log()

    def load(entry: ManifestEntry) -> tuple[str, int, str, int]:
        if not path_exists(spark, entry.file):
            return entry.table, entry.level, "skipped", 0
        file_id = fingerprint(spark, entry.file)
        done = [rows for fid, _, rows in store.committed(entry.table) if fid == file_id]
        if done:
            return entry.table, entry.level, "loaded", done[0]
        broken = has_broken_lines(spark, entry.file) if multiline is None else multiline
        batch = typed(read_delimited(spark, entry.file, entry.table, sep, broken), entry.table)
        batch = batch.cache()
        try:
            if _total(violations(batch, entry.table, store)) > 0:
                return entry.table, entry.level, "rejected", 0
            rows = store.append(entry.table, file_id, conform(batch.drop("_bad_parse"), entry.table))
            return entry.table, entry.level, "loaded", rows
        finally:
            batch.unpersist()

    report = []
    for run in independent_runs(manifest):
        report += run_together([lambda e=entry: load(e) for entry in run])
    return spark.createDataFrame(report, "table string, level int, status string, rows bigint")


def stored_row_counts(spark: SparkSession, store_folder: str, tables: list[str] | None = None) -> DataFrame:
    """Rows held by each stored table."""
    store = Store(spark, store_folder)
    names = tables or list(LOAD_LEVELS)
    out = []
    for name in names:
        out.append((name, store.table(name).count()))
    return spark.createDataFrame(out, "table string, rows bigint")
