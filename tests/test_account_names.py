"""Account names typed in different ways, with results written by hand."""

from __future__ import annotations

import datetime as dt

from escalade.plans.accounts import match_account_names


def test_spelling_variants_name_one_account(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    accounts = spark.createDataFrame([(1, "Acme  Corp", new), (2, "acme corp", old), (3, " ACME corp", old), (4, "Ünal", None), (5, None, old)], "account_id long, account_name string, created_at timestamp")
    typed = ["Acme Corp", "Acme Corp", " acme \tCORP\n", "ünal", "Unal", "", None]
    found = {tuple(r) for r in match_account_names(spark.createDataFrame([(t,) for t in typed], "Account string"), accounts).collect()}
    assert found == {("Acme Corp", 2, 3, 2), (" acme \tCORP\n", 1, 3, 2), ("ünal", 1, 1, 4), ("Unal", 1, 0, None), ("", 1, 0, None)}
