"""Each query with reference SQL returns the same rows as DuckDB, on two data sets."""

from __future__ import annotations

import pytest

from postsift.plans import queries as q
from postsift.plans.reference_sql import available, reference_sql

from compare import assert_same_rows, duck_tables

TABLES = ("posts", "score_requests", "label_catalog", "sentiment_lexicon", "model_vocab",
          "model_coefs", "model_classes", "model_settings")

QUERY_FUNCTIONS = {
    "resolve_columns": q.resolve_columns_query,
}


def query_function(name):
    return QUERY_FUNCTIONS.get(name) or getattr(q, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = duck_tables(data_dir, TABLES)
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    assert_same_rows(query_function(name)(spark, data_dir), rows, cols)
