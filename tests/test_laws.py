"""Restart, replay and stability laws of the incremental jobs."""

from pyspark.sql import functions as F

from snowmart import jobs
from snowmart.plans import incremental, scd, warehouse
from snowmart.plans.mart import CATEGORY_KEY_MAP
from snowmart.sources.feeds import read_feed, read_feeds
from snowmart.streaming import sales as stream_sales
from tests.conftest import data_dir


def _attrs(df, key):
    return sorted(tuple(r) for r in df.drop(key).collect())


def test_customer_batches_resume_and_replay(spark, tmp_path):
    folder = data_dir("sf0.001")
    crm, erp = read_feed(spark, folder, "crm_customers"), read_feed(spark, folder, "erp_customers")
    loc = str(tmp_path / "customers")
    first = scd.apply_customer_batches(spark, crm, erp, loc, max_batches=2)  # stops after two batches
    ids_before = dict(first.select("customer_key", "customer_id").collect())
    final = scd.apply_customer_batches(spark, crm, erp, loc)  # resumes at the third
    again = scd.apply_customer_batches(spark, crm, erp, loc)  # nothing left: unchanged
    ids_after = dict(final.select("customer_key", "customer_id").collect())
    assert all(ids_after[k] == v for k, v in ids_before.items())
    assert min(v for k, v in ids_after.items() if k not in ids_before) > max(ids_before.values())
    assert _attrs(final, "customer_id") == _attrs(again, "customer_id")
    built = jobs.dim_customer(spark, folder).drop("customer_id")
    assert sorted(tuple(r) for r in final.drop("customer_id").collect()) == sorted(tuple(r) for r in built.collect())


def test_product_upsert_keeps_ids_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.001")
    feeds = read_feeds(spark, folder)
    cat_map = jobs.mart_for(spark, folder)[CATEGORY_KEY_MAP]
    once = scd.product_upsert(spark, feeds.product_versions, cat_map, feeds.category_codes, feeds.category_alias,
                              str(tmp_path / "p1"))
    twice = scd.scd1_upsert(once, once.drop("product_id"), "product_key", "product_id", scd.PRODUCT_ATTRS)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.select(*once.columns).collect())
    built = jobs.dim_product(spark, folder).drop("product_id")
    assert sorted(tuple(r) for r in once.drop("product_id").select(*built.columns).collect()) == \
        sorted(tuple(r) for r in built.collect())


def test_monthly_append_survives_a_stop_and_a_rerun(spark, tmp_path):
    folder = data_dir("sf0.001")
    sales = read_feed(spark, folder, "crm_sales")
    mart = jobs.mart_for(spark, folder)
    loc = str(tmp_path / "inc")
    done = incremental.append_months(spark, sales, mart, loc, max_months=5)
    assert len(done) == 5
    incremental.append_months(spark, sales, mart, loc)
    assert incremental.append_months(spark, sales, mart, loc) == []  # a finished run appends nothing
    got = incremental.appended_fact(spark, loc).drop("loaded_at")
    want = jobs.fact_sales(spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_backlog_of_months_goes_through_the_lookups_once(spark, tmp_path):
    from snowmart.sources.tables import done_items
    folder, loc = data_dir("sf0.001"), str(tmp_path / "inc")
    months = incremental.append_months(spark, read_feed(spark, folder, "crm_sales"), jobs.mart_for(spark, folder), loc)
    recorded = done_items(spark, f"{loc}/_months")
    assert len(months) > 12 and recorded.count() == len(months)
    assert recorded.select("run_id").distinct().count() == 1


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, tmp_path):
    folder = data_dir("sf0.001")
    mart = jobs.mart_for(spark, folder)
    src = str(tmp_path / "feed")
    sales = read_feed(spark, folder, "crm_sales")
    parts = sales.randomSplit([0.5, 0.5], seed=7)
    # First run sees half of the lines, the restart sees the rest arrive.
    parts[0].write.parquet(f"{src}/crm_sales.parquet")
    loc = str(tmp_path / "stream")
    stream_sales.ingest_sales(spark, stream_sales.read_sales_stream(spark, src), mart, loc)
    parts[1].write.mode("append").parquet(f"{src}/crm_sales.parquet")
    fact, quarantine = stream_sales.ingest_sales(spark, stream_sales.read_sales_stream(spark, src), mart, loc)
    fact2, _ = stream_sales.ingest_sales(spark, stream_sales.read_sales_stream(spark, src), mart, loc)
    want = jobs.fact_sales(spark, folder)
    assert fact2.count() == want.count()
    assert fact2.exceptAll(want).count() == 0 and want.exceptAll(fact2).count() == 0
    assert quarantine.count() == jobs.sales_quarantine(spark, folder).count()


def test_daily_revenue_does_not_depend_on_arrival_order(spark, tmp_path):
    folder = data_dir("sf0.001")
    mart = jobs.mart_for(spark, folder)
    sales = read_feed(spark, folder, "crm_sales")
    src = str(tmp_path / "feed")
    # Later-loaded lines first, in several files.
    sales.orderBy(F.desc("loaded_at")).repartition(4).write.parquet(f"{src}/crm_sales.parquet")
    stream = stream_sales.read_sales_stream(spark, src, max_files_per_trigger=1)
    got = stream_sales.daily_revenue_stream(spark, stream, mart, str(tmp_path / "daily"))
    want = jobs.stream_daily_revenue(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_partitioned_fact_round_trip_is_lossless(spark, tmp_path):
    folder = data_dir("sf0.001")
    want = jobs.fact_sales(spark, folder)
    path = str(tmp_path / "by_year")
    counts = warehouse.partitioned_write_summary(spark, want, path, partitions=4)
    back = spark.read.parquet(path)
    assert back.drop("order_year").exceptAll(want).count() == 0
    assert want.exceptAll(back.drop("order_year")).count() == 0
    assert sum(r.row_count for r in counts.collect()) == want.count()
    assert back.filter("order_year = 2020").inputFiles()  # the year folder prunes the scan


def test_a_second_full_refresh_gives_identical_tables(spark, tmp_path):
    from snowmart import model
    from snowmart.plans.mart import build_mart, open_mart
    feeds = read_feeds(spark, data_dir("sf0.001"))
    loc = str(tmp_path / "warehouse")
    first = build_mart(spark, feeds, loc)
    second = build_mart(spark, feeds, loc)
    assert open_mart(spark, loc).path == second.path != first.path
    for name in model.TABLES:
        a, b = first[name], second[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
