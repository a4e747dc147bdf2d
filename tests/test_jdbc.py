"""Reading an operational table over JDBC, split into range queries, from an
embedded in-memory Derby database (no server)."""

import uuid

from mostrador.sources.tables import read_jdbc_table, read_table


def test_partitioned_jdbc_read_round_trips(spark, sf001):
    url = f"jdbc:derby:memory:store{uuid.uuid4().hex[:8]};create=true"
    employees = read_table(spark, sf001, "employees")
    employees.write.format("jdbc").option("url", url).option("dbtable", "EMPLOYEES").save()
    back = read_jdbc_table(
        spark, url, "employees", source_table="EMPLOYEES",
        partition_column="EMPLOYEE_ID", lower_bound=0, upper_bound=20, partitions=3,
    )
    assert back.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, employees.collect()))
