"""Intermediate tables in the shared folder."""

import time

from tidemark.session import CLEANUP_CONF, write_shared


def test_shuffle_files_go_with_the_query(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before, setting = shuffled(), spark.conf.get(CLEANUP_CONF, "false")
    table = write_shared(spark.range(1000).repartition(4, "id"), "rows")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000 and spark.conf.get(CLEANUP_CONF, "false") == setting
    spark.range(1000).repartition(4, "id").write.format("noop").mode("overwrite").save()
    assert shuffled() - before
