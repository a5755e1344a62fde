"""The loader sizes its files by data volume: small days give one file, a large day several."""

import glob
import os

from pulsekit.sources import lake as lake_mod
from pulsekit.sources import loaders


def _files_per_day(table):
    days = glob.glob(f"{table}/event_date=*")
    return {os.path.basename(d): len(glob.glob(f"{d}/delivery=*/*.parquet")) for d in days}


def test_one_file_per_small_day(spark, lake_small, scratch):
    loaded = loaders.load_feed_actions(spark, lake_small, scratch)
    files = _files_per_day(f"{scratch}/feed_actions")
    assert files and set(files.values()) == {1}
    assert loaded.count() == spark.read.parquet(f"{scratch}/feed_actions").count()


def test_large_day_is_split_and_keeps_every_row(spark, lake_small, scratch):
    # The same rows spread over eight files, as a raw log arrives from many writers; a day can
    # only be split between the map tasks that read it, and one file is read by one task.
    lake = f"{scratch}/lake"
    lake_mod.read_table(spark, lake_small, "feed_actions").repartition(8).write.parquet(f"{lake}/feed_actions.parquet")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        loaded = loaders.load_feed_actions(spark, lake, f"{scratch}/small_files")
    finally:
        spark.conf.set(key, before)
    files = _files_per_day(f"{scratch}/small_files/feed_actions")
    assert max(files.values()) > 1
    expected = loaders.load_feed_actions(spark, lake_small, f"{scratch}/again")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_late_rows_of_a_second_delivery_join_their_day(spark, lake_small, scratch):
    feed = lake_mod.read_table(spark, lake_small, "feed_actions")
    late = "pmod(xxhash64(user_id, post_id, time), 10) = 0"
    for name, rows in (("first", feed.where(f"not {late}")), ("second", feed.where(late))):
        rows.write.parquet(f"{scratch}/{name}/feed_actions.parquet")
    expected = sorted(map(tuple, loaders.load_feed_actions(spark, lake_small, f"{scratch}/whole").collect()), key=repr)
    for name in ("first", "second", "first"):
        loaded = loaders.load_feed_actions(spark, f"{scratch}/{name}", f"{scratch}/clean")
    assert sorted(map(tuple, loaded.collect()), key=repr) == expected
    quarantined = spark.read.parquet(f"{scratch}/clean/feed_actions_quarantine").count() if len(expected) < feed.count() else 0
    assert len(expected) + quarantined == feed.count()
