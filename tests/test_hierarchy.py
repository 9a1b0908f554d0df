"""Parent chains resolved by pointer jumping."""

from __future__ import annotations

from escalade.operators.hierarchy import resolve_roots
from escalade.plans import reference_sql
from escalade.plans.accounts import account_roots_job
from tests.helpers import assert_same_rows


def test_chains_cycles_and_missing_parents(spark):
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    edges += [(100 + i, 100 + i - 1 if i else None) for i in range(40)]
    df = spark.createDataFrame(edges, "account_id long, parent_account_id long")
    got = {r.account_id: (r.root_account_id, r.depth) for r in resolve_roots(df).collect()}
    assert got[1] == (1, 0) and got[4] == (1, 3)
    assert got[5] == (5, 0) and got[6] == (5, 1)
    assert got[7] == (None, None) and got[8] == (None, None) and got[9] == (None, None)
    assert got[10] == (None, None)
    assert got[139] == (100, 39)


def test_account_roots_matches_reference_sql(spark, tables):
    assert_same_rows(account_roots_job(spark, tables), reference_sql("account_roots"), tables)
