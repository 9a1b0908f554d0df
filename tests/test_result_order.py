"""Results whose order is part of what they promise."""

from __future__ import annotations

from escalade.plans.requests import escalations_sorted_desc_job


def test_rows_come_in_descending_key_order_with_null_keys_last(spark, tables):
    keys = [r.SR_Num for r in escalations_sorted_desc_job(spark, tables).select("SR_Num").collect()]
    named = [k for k in keys if k is not None]
    assert len(set(named)) > 1 and keys == sorted(named, reverse=True) + [None] * (len(keys) - len(named))
