from itertools import permutations

import pytest

from aforo.llm.audit import COUNTS, FILTER_INTERACTIONS_SQL, audit_filters, filter_interactions, judge_documents, removal_intervals
from tests.oracle import assert_same_rows


def test_intervals_hold_the_orders_that_remove_at_a_step():
    orders = list(permutations(range(4)))
    for failed in range(16):
        removed = {(step, rank) for step, start, stop in removal_intervals(failed, 4) for rank in range(start, stop)}
        steps = [next((step for step, at in enumerate(order) if failed >> at & 1), None) for order in orders]
        assert removed == {(step, rank) for rank, step in enumerate(steps) if step is not None}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_totals_match_the_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(filter_interactions(spark, path), path, FILTER_INTERACTIONS_SQL)


def test_two_filters_by_hand(spark):
    rows = [("x", True, True, True, False), ("x", True, False, False, True), ("x", False, False, True, None), (None, None, True, None, None)]
    judged = spark.createDataFrame(rows, "part string, A boolean, B boolean, good boolean, toxic boolean")
    got = {(r.part, r.filter_order, r.step): tuple(r[name] for name in COUNTS) for r in audit_filters(judged, "AB").collect()}
    assert got == {
        ("x", "AB", 1): (1, 2, 0, 1, 1, 1, 3), ("x", "AB", 2): (1, 0, 1, 0, 0, 0, 1),
        ("x", "BA", 1): (2, 1, 0, 0, 1, 0, 1), ("x", "BA", 2): (1, 1, 1, 1, 0, 1, 3),
        ("", "AB", 1): (1, 0, 0, 0, 0, 0, 0), ("", "AB", 2): (0, 1, 0, 1, 0, 0, 2),
        ("", "BA", 1): (0, 1, 0, 1, 0, 0, 2), ("", "BA", 2): (0, 0, 0, 0, 0, 0, 0),
    }
    assert audit_filters(judged.where("part = 'none'"), "AB").count() == 0


def test_odd_rows_are_judged(spark):
    good = " ".join(f"w{n}" for n in range(300))
    rows = [(1, good, None, 0), (1, good, None, 0), (2, good, "s", 0), (None, good, "s", 0), (3, None, "s", 0), (4, "", "s", 0), (5, good + "|" * 100_000, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, digest int")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.A, r.D, r.E, r.good, r.toxic) for r in judge_documents(docs, labels).collect()}
    assert got == {
        (None, False, False, False, True, True), ("s", False, False, True, None, None), ("s", False, False, False, None, None),
        ("s", True, False, False, None, None), ("s", True, False, True, None, None), ("s", False, True, False, None, None),
    }
