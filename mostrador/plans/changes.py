"""Changes between two extracts of the operational tables, so that a load can take only these."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.concurrent import run_together
from ..operators.materialize import store


def table_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The rows that turn ``earlier`` into ``later``: key, change, changed_columns and row.

    The first column is the key, which no row of an extract shares with another.  ``change``
    is 'added', 'removed' or 'changed'; ``row`` is the later row, NULL for removed ones.  Values
    are compared exactly, and NULL equals NULL.
    """
    key, *others = later.columns
    whole = lambda df, name: df.select(F.col(key).alias("key"), F.struct(*later.columns).alias(name))
    both = whole(earlier, "old").join(whole(later, "row"), "key", "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in others])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("row").isNull(), "removed").when(F.size("_differing") > 0, "changed")
    return (
        both.withColumn("_differing", differing)
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("key", "change", F.when(F.col("change") == "changed", F.col("_differing")).alias("changed_columns"), "row")
    )


def apply_changes(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """``earlier`` with a change set applied: the later extract."""
    key = earlier.columns[0]
    kept = earlier.join(changes.select(F.col("key").alias(key)), key, "left_anti")
    return kept.unionByName(changes.where(F.col("row").isNotNull()).select("row.*"))


def extract_changes(earlier: dict[str, DataFrame], later: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each table's change set to the new folder ``out/<table>``; returns table, key, change, changed_columns."""

    def write(table: str) -> DataFrame:
        changes = store(table_changes(earlier[table], later[table]), f"{out.rstrip('/')}/{table}").df
        return changes.select(F.lit(table).alias("table"), "key", "change", "changed_columns")

    return reduce(DataFrame.unionByName, run_together([lambda t=table: write(t) for table in later]))
