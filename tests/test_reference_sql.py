"""Every job with reference SQL returns exactly what the SQL returns, in DuckDB, on the same feeds."""

import pytest

from snowmart import jobs
from snowmart.plans.sql import available
from tests.conftest import data_dir
from tests.oracle import assert_same

ORDERED = {"delivery_performance", "price_lookup", "table_profile", "fk_audit", "sales_by_weekday"}


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, sf):
    folder = data_dir(sf)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, name, ordered=name in ORDERED)
