"""Readers for the operational tables stored as one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TABLES


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


# Columns in which text that is no date counts as unknown instead of stopping the read.
LENIENT_DATES = {"delivery_date"}


def date_text(text: Column) -> Column:
    """``text`` where it is written as year, month and day, else NULL.

    A cast to a date alone also takes a bare year, or a date with text after it.
    """
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared schema and order; absent columns become typed NULLs."""
    present = {field.name: field.dataType for field in df.schema.fields}

    def typed(name: str, dtype) -> Column:
        if name not in present:
            return F.lit(None).cast(dtype)
        if name not in LENIENT_DATES:
            return F.col(name).cast(dtype)
        is_text = isinstance(present[name], T.StringType)
        return (date_text(F.col(name)) if is_text else F.col(name)).try_cast(dtype)

    return df.select(*[typed(name, dtype).alias(name) for name, dtype in TABLES[table].columns])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one stored operational table with the declared column types."""
    return conform(spark.read.parquet(table_path(folder, table)), table)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[table].schema)


def table_exists(spark: SparkSession, folder: str, table: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


class Sources:
    """The operational tables of one folder, read lazily and at most once.

    ``optional`` names tables that may be absent; an absent optional table is
    replaced by an empty one with the declared schema and recorded in
    ``missing``.  Any other absent table raises when first used.
    """

    def __init__(self, spark: SparkSession, folder: str, optional: tuple[str, ...] = ()):
        self.spark = spark
        self.folder = folder
        self.optional = set(optional)
        self.missing: list[str] = []
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table in self.optional and not table_exists(self.spark, self.folder, table):
                self.missing.append(table)
                self._frames[table] = empty_table(self.spark, table)
            else:
                self._frames[table] = read_table(self.spark, self.folder, table)
        return self._frames[table]

    def __setitem__(self, table: str, df: DataFrame) -> None:
        self._frames[table] = conform(df, table)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        src = cls(spark, "")
        for name, df in frames.items():
            src[name] = df
        return src


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    source_table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read an operational table over JDBC with the declared column types.

    With ``partition_column`` and its bounds, Spark issues ``partitions``
    range queries in parallel instead of one single-connection scan.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    return conform(df.select([F.col(c).alias(c.lower()) for c in df.columns]), table)
