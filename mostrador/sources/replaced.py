"""Tables replaced under their own name, as plain Parquet that any reader takes.

A new version is written beside the table and then renamed into its place.  The
version before it is kept in ``_earlier``; nothing is deleted.  Only tables that were
put in place this way are replaced.  The two renames are single steps on HDFS and
local disks; on object stores, where renaming copies, use a catalog table instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.materialize import Stored, store
from .files import filesystem

MARK = "_replaceable"


def stage(df: DataFrame, root: str, name: str) -> Stored:
    """Write the next version of table ``name`` below ``root``, where no reader sees it yet."""
    staged = store(df, f"{root}/_incoming/{name}-{uuid.uuid4().hex}")
    fs, mark = filesystem(df.sparkSession, f"{staged.path}/{MARK}")
    fs.createNewFile(mark)
    return staged


def publish(spark: SparkSession, staged: Stored, root: str, name: str) -> None:
    """Put a staged version in the table's place."""
    fs, table = filesystem(spark, f"{root}/{name}")
    new = filesystem(spark, staged.path)[1]
    if fs.exists(table):
        if not fs.exists(filesystem(spark, f"{root}/{name}/{MARK}")[1]):
            raise FileExistsError(f"{root}/{name} holds files that no refresh has written")
        kept = filesystem(spark, f"{root}/_earlier/{name}-{uuid.uuid4().hex}")[1]
        fs.mkdirs(kept.getParent())
        if not fs.rename(table, kept):
            raise OSError(f"could not move {root}/{name} to {kept}")
    if not fs.rename(new, table):
        raise OSError(f"could not move {staged.path} to {root}/{name}")
