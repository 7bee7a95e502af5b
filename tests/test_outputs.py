"""Files that jobs write, read back and compared with their source; training jobs end to end."""

from __future__ import annotations

import hashlib

from postsift.operators import prepare as prep


def test_labels_outside_the_list_become_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, "A"), (3, None)], "row_id long, label string")
    allowed = spark.createDataFrame([("a",), ("a",), (None,)], "label string")
    assert sorted(map(tuple, prep.null_unlisted_labels(df, allowed).collect())) == [(1, "a"), (2, None), (3, None)]
