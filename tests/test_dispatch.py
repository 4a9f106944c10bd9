"""Free drivers near each pickup, and the grid that finds them."""

from __future__ import annotations

import itertools
import random

from oracle_compare import assert_same_rows
from ridelake.plans import dispatch


def test_matches_reference_sql(spark, sf001, odd_dir):
    for base in (sf001, odd_dir):
        assert_same_rows(dispatch.dispatch_audit_job(spark, base), base, dispatch.DISPATCH_AUDIT_SQL)


def test_sparse_drivers_are_searched_once_with_the_same_result(spark, odd_dir, monkeypatch):
    searched = []
    own = dispatch.own_cell
    monkeypatch.setattr(dispatch, "own_cell", lambda *at: searched.append(at[-1]) or own(*at))
    dispatch.dispatch_audit_job(spark, odd_dir)
    assert set(searched) == {2.0}
    monkeypatch.setattr(dispatch, "MAX_COMPANY", 0)
    assert_same_rows(
        dispatch.dispatch_audit_job(spark, odd_dir), odd_dir, dispatch.DISPATCH_AUDIT_SQL
    )
    assert set(searched) == set(dispatch.SEARCH_KM)
