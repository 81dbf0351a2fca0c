"""Stored summaries: sizes and choice against a plain version, and reports against the fact."""

import random
from itertools import combinations

import pytest

from snowmart import jobs
from snowmart.plans.summaries import ATTRIBUTES, FINEST, GROUPINGS, choose_summaries, name_of, rows_by_product, store_summaries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return store_summaries(jobs.mart_for(spark, data_dir("sf0.001")), str(tmp_path_factory.mktemp("summaries") / "s"))


def plain_choice(rows, share):
    """The choice as it is stated: try every grouping, and sum every grouping's cost anew each time."""
    def total(kept):
        return sum(min(rows[s] for s in kept if g <= s) for g in GROUPINGS)

    kept, left = [FINEST], share * rows[FINEST]
    while True:
        tried = sorted((total([*kept, c]), rows[c], name_of(c), c) for c in GROUPINGS if c not in kept and rows[c] <= left)
        if not tried or tried[0][0] >= total(kept):
            return kept
        kept.append(tried[0][3])
        left -= rows[kept[-1]]


def test_sizes_choice_and_totals(spark, store):
    lines = jobs.sales_detail(spark, data_dir("sf0.001")).select(
        "product_key", "category", "country", "region", "order_date", "sales_amount").collect()
    values = [(r[0], r[1], r[2], r[3], (r[4].year, r[4].month), r[4].year) for r in lines]
    for n in range(len(ATTRIBUTES) + 1):
        for places in combinations(range(len(ATTRIBUTES)), n):
            assert store.rows[frozenset(ATTRIBUTES[i] for i in places)] == len({tuple(v[i] for i in places) for v in values})
    assert store.kept == plain_choice(store.rows, 0.5) and len(store.kept) > 2
    overview = store.overview().collect()
    assert len(overview) == 64 and {r["sales_amount"] for r in overview} == {sum(r[5] for r in lines)}


def test_choice_equals_the_plain_one_for_any_sizes():
    for seed in range(20):
        draw = random.Random(seed)
        factor = {a: draw.randint(1, 6) for a in ATTRIBUTES}
        rows = {g: 1 for g in GROUPINGS}
        for g in GROUPINGS:
            for a in g:
                rows[g] *= factor[a]
        assert choose_summaries(rows, 0.7) == plain_choice(rows, 0.7)


def test_a_report_reads_a_stored_summary_and_equals_the_fact(spark, store):
    report = store.report("category", "order_year")
    assert not any("fact_sales" in f for f in report.inputFiles())
    want = jobs.sales_summary(spark, data_dir("sf0.001")).select("category", "order_year", "lines", "quantity", "sales_amount")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, want.collect()))
    with pytest.raises(ValueError):
        store.report("colour")


def test_sizes_by_product_do_not_repeat_the_summary(spark, store):
    groupings = [g for g in GROUPINGS if {"product_key", "category"} <= g]
    sizes = rows_by_product(store.summary(FINEST), groupings)
    assert "Expand" not in sizes._jdf.queryExecution().executedPlan().toString()
    assert sizes.first().asDict() == {name_of(g): store.rows[g] for g in groupings}
