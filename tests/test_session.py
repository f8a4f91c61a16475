import os

import pytest

from rateflow.session import durable_root, storage_root, write_table


def test_write_table_never_replaces_files(spark, scratch):
    target = os.path.join(scratch, "t")
    back = write_table(spark.range(3), spark, "t", path=target)
    assert back.count() == 3
    with pytest.raises(Exception):
        write_table(spark.range(5), spark, "t", path=target)
    assert spark.read.parquet(target).count() == 3


def test_partitioned_table_keeps_column_order(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "term string, v long")
    back = write_table(df, spark, "p", partition_by="term")
    assert back.columns == ["term", "v"]
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", 2)]


def test_durable_root_is_the_configured_folder_or_the_session_one(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    expected = configured.rstrip("/") if configured else storage_root(spark)
    assert durable_root(spark) == expected
