"""The stored order of the fact: its curve, and how little of the fact a lookup by any of its columns reads."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snowmart import jobs
from snowmart.operators.layout import curve_position, slice_number
from snowmart.plans.mart import for_lookups, order_days
from snowmart.functions import expressions as X
from tests.conftest import data_dir

COLUMNS = ["order_date_id", "customer_id", "product_id", "location_id"]


def test_curve_interleaves_bits(spark):
    rows = [(random.Random(i).randrange(16), random.Random(-i).randrange(16), i % 16) for i in range(200)]
    got = spark.createDataFrame(rows, "a long, b long, c long").select("*", curve_position(["a", "b", "c"], 4).alias("p")).collect()
    for a, b, c, p in got:
        assert p == int("".join(x + y + z for x, y, z in zip(*(f"{v:04b}" for v in (a, b, c)))), 2)


def test_slices_are_equal_and_take_in_values_outside(spark):
    values = spark.createDataFrame([(v,) for v in (-5, 1, 25, 26, 100, 999, None)], "v int")
    assert [r[0] for r in values.select(slice_number(F.col("v"), 1, 100, 2)).collect()] == [0, 0, 0, 1, 3, 3, 3]


@pytest.fixture(scope="module")
def row_groups(spark, tmp_path_factory):
    """Rows, and the lowest and highest value of each lookup column, of every row group of a fact in small ones."""
    mart = jobs.mart_for(spark, data_dir("sf0.1"))
    path = str(tmp_path_factory.mktemp("layout") / "fact")
    days = order_days(mart.fact_sales.select(X.key_to_date("order_date_id")))
    (for_lookups(mart, mart.fact_sales, days).write.option("parquet.block.size", 16384).option("parquet.page.size", 4096)
     .option("parquet.page.size.row.check.min", 100).parquet(path))
    groups = []
    for file in spark.read.parquet(path).inputFiles():
        footer = pq.ParquetFile(file.removeprefix("file:")).metadata
        place = {footer.schema.column(i).name: i for i in range(footer.num_columns)}
        for g in map(footer.row_group, range(footer.num_row_groups)):
            stats = {c: g.column(place[c]).statistics for c in COLUMNS}
            groups.append({c: (s.min, s.max) for c, s in stats.items()})
    assert len(groups) > 500
    return mart, groups


@pytest.mark.parametrize("column", COLUMNS)
def test_a_lookup_by_any_column_reads_a_small_part_of_the_row_groups(row_groups, column):
    mart, groups = row_groups
    values = [r[0] for r in mart.fact_sales.select(column).distinct().collect()]
    share = [sum(low <= v <= high for low, high in (g[column] for g in groups)) / len(groups) for v in values]
    assert sum(share) / len(share) < 0.25
