"""Session helpers: reading tables, stream paths and the shared folder."""

from __future__ import annotations

from eventflow.session import read_table, shared_dir, table_stream_path
from tests.conftest import data_dir


def test_tables_are_dealt_over_partitions_only_if_asked(spark):
    scan = spark.read.parquet(f"{data_dir('sf0.001')}/ride_log.parquet")
    assert read_table(spark, data_dir("sf0.001"), "ride_log").rdd.getNumPartitions() == scan.rdd.getNumPartitions()
    spark.conf.set("spark.eventflow.readPartitions", "5")
    try:
        assert read_table(spark, data_dir("sf0.001"), "ride_log").rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("spark.eventflow.readPartitions")


def test_stream_path_of_a_single_file_table_is_a_glob(spark, scratch):
    assert table_stream_path(spark, data_dir("sf0.001"), "ride_log").endswith("ride_log.parq[u]et")
    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    assert table_stream_path(spark, scratch, "t") == f"{scratch}/t.parquet"


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder and not folder.endswith("/")
