"""Limits that only show on very large tables, and tables stored in other layouts."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from postsift.operators.prepare import split_quotas
from postsift.session import materialize


def test_quotas_of_classes_with_ten_billion_rows(spark):
    n = 10_000_000_000
    sizes = spark.createDataFrame([("a", n), ("b", n + 1)], "label string, count long")
    rows = {r.label: r for r in split_quotas(sizes).collect()}
    total = 2 * n + 1
    assert sum(r.n_train + r.n_val + r.n_test for r in rows.values()) == total
    assert sum(r.n_test for r in rows.values()) == -(-total // 5)


def test_stored_tables_leave_no_shuffle_files(spark):
    folder = Path(spark.conf.get("spark.local.dir", "/tmp"))

    def files() -> set[Path]:
        return set(folder.glob("blockmgr-*/*/shuffle_*"))

    before = files()
    table = materialize(spark.range(10_000).select(F.xxhash64("id").alias("key")).repartition("key"))
    # Spark removes the files in the background.
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before
    assert table.count() == table.distinct().count() == 10_000
