"""Dense keys and ranks computed with range partitions equal the plain
single-machine answers, whatever the input partitioning."""

import random

from pyspark.sql import functions as F

from mostrador.operators.keys import dense_keys, rows_before


def test_dense_keys_match_sorted_positions(spark):
    rng = random.Random(3)
    values = rng.sample(range(-10_000, 10_000), 2_000)
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    for parts in (1, 7):
        keyed = dense_keys(df.repartition(parts), ["v"], "k", start=1, partitions=5)
        got = {r["v"]: r["k"] for r in keyed.collect()}
        want = {v: i + 1 for i, v in enumerate(sorted(values))}
        assert got == want


def test_dense_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "v bigint")
    assert dense_keys(df, ["v"], "k").count() == 0


def test_rows_before_with_ties_and_nulls(spark):
    from mostrador.operators import keys

    values = [5, 5, 1, 9, 9, 9, 2, None, 7, 3, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    got = {r["id"]: r["w"] for r in keys.rows_before(df, "v", True, "w").collect()}
    present = [v for v in values if v is not None]
    assert got == {i: (None if v is None else sum(1 for x in present if x < v)) for i, v in enumerate(values)}


def test_rows_before_counts_strictly_smaller_and_larger(spark):
    rng = random.Random(5)
    # Heavy ties: one value holds a third of the rows.
    values = [7] * 300 + [rng.randint(0, 50) for _ in range(600)] + [None] * 10
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    up = {r["id"]: r["w"] for r in rows_before(df, "v", True, "w").collect()}
    down = {r["id"]: r["w"] for r in rows_before(df, "v", False, "w").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert up[i] is None and down[i] is None
        else:
            assert up[i] == sum(1 for x in present if x < v)
            assert down[i] == sum(1 for x in present if x > v)


def test_fact_ids_do_not_depend_on_partitioning(spark, sf001):
    from mostrador import jobs

    first = jobs.fact_sales_with_ids_job(spark, sf001).select("fact_id", "line_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = jobs.fact_sales_with_ids_job(spark, sf001).select("fact_id", "line_id")
        a = sorted(map(tuple, first.collect()))
        b = sorted(map(tuple, second.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    ids = [x for x, _ in a]
    assert ids == list(range(1, len(ids) + 1))
    lines = [y for _, y in a]
    assert lines == sorted(lines)


def test_dense_keys_shuffle_the_rows_once(spark):
    keyed = dense_keys(spark.range(1000).withColumn("wide", F.lit("x")), ["id"], "k")
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    # What is left to do reads the stored ranges; only their row counts are exchanged.
    assert not [part for part in plan.split("Exchange")[1:] if "wide" in part.splitlines()[0]]
    assert "hashpartitioning(id" not in plan and keyed.where("k <> id + 1").count() == 0
