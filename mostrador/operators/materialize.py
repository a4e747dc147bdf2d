"""Cut lineage by writing a table once to the shared checkpoint folder.

``Dataset.checkpoint()`` computes its input twice (one job to evaluate it,
one to write the checkpoint) unless it is also persisted.  Writing Parquet
below ``spark.checkpoint.dir`` computes it once; the row count is observed
during that same write, so size checks that follow cost no extra job.  The
stored copy is fixed, so a recomputed downstream task always reads the same
rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import scratch_path


@dataclass(frozen=True)
class Stored:
    df: DataFrame
    rows: int
    path: str


def store(df: DataFrame, path: str) -> Stored:
    """Write ``df`` as Parquet to the new folder ``path``, counting its rows on the way."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    rows = int(obs.get["rows"])
    return Stored(df.sparkSession.read.schema(df.schema).parquet(path), rows, path)


def materialize(df: DataFrame, label: str = "table") -> Stored:
    return store(df, scratch_path(df.sparkSession, "tables", f"{label}-{uuid.uuid4().hex}"))
