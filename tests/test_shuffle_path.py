"""The shuffle path that large dimensions take gives the same mart as the broadcast path."""

from snowmart.plans.mart import build_mart
from snowmart.sources.feeds import read_feeds
from tests.conftest import data_dir


def test_mart_is_the_same_without_broadcasts(spark, tmp_path):
    feeds = read_feeds(spark, data_dir("sf0.001"))
    small = build_mart(spark, feeds, str(tmp_path / "broadcast"))
    settings = {
        "snowmart.broadcast.maxBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        # Treat any customer with 0.5% of the lines as hot, so the salted path runs.
        "snowmart.skew.hotShare": "0.005",
        "snowmart.skew.saltBuckets": "4",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        large = build_mart(spark, feeds, str(tmp_path / "shuffle"))
        for name in ("dim_customer", "dim_product", "fact_product_price", "fact_sales", "sales_quarantine"):
            a, b = small[name], large[name]
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_salted_join_matches_a_plain_join(spark):
    from pyspark.sql import functions as F
    from snowmart.operators.joins import hot_keys, salted_lookup_join
    # Made-up lines: key "k0" holds half of them.
    fact = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("k0")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"), F.col("id"))
    dim = spark.range(60).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("dkey"),
                                 (F.col("id") * 10).alias("v"))
    before = {k: spark.conf.get(k, None) for k in ("snowmart.broadcast.maxBytes", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("snowmart.broadcast.maxBytes", "0")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "k0" in hot_keys(fact, "key", 0.1)
        got = salted_lookup_join(fact, dim, "key", "dkey", "left").select("id", "key", "v")
        want = fact.join(dim, fact["key"] == dim["dkey"], "left").select("id", "key", "v")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        assert got.count() == 4000
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_reports_are_the_same_on_the_salted_shuffle_path(spark):
    from snowmart import jobs
    folder = data_dir("sf0.001")
    names = ["sales_detail", "delivery_performance", "lines_per_customer", "order_summary", "profit_lines",
             "top_customers_by_revenue", "basket_pair_counts"]
    want = {n: sorted(map(tuple, getattr(jobs, n)(spark, folder).collect())) for n in names}
    settings = {"snowmart.broadcast.maxBytes": "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "snowmart.skew.hotShare": "0.005", "snowmart.skew.saltBuckets": "4"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for n in names:
            assert sorted(map(tuple, getattr(jobs, n)(spark, folder).collect())) == want[n], n
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_large_lookups_shuffle_few_lines(spark, tmp_path):
    """Between the sizes at which all lookups fit and none does, results stay and only lines in doubt are looked up twice."""
    from snowmart.operators.joins import fits_broadcast
    from snowmart.plans import facts
    from snowmart.plans.mart import COST_LOOKUP, CUSTOMER_LOOKUP
    feeds = read_feeds(spark, data_dir("sf0.001"))
    mart = build_mart(spark, feeds, str(tmp_path / "broadcast"))
    customers, lookup = mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP]
    before = spark.conf.get("snowmart.broadcast.maxBytes", None)
    try:
        spark.conf.set("snowmart.broadcast.maxBytes", str(customers.count() * 50))
        assert not fits_broadcast(lookup) and facts.periods_by_product(lookup) is not None
        doubtful = facts.doubtful_lines(feeds.crm_sales, customers, lookup)
        assert doubtful.count() < feeds.crm_sales.count() / 2
        checked = facts.validate_sales(feeds.crm_sales, customers, lookup)
        rejected = facts.quarantine_rows(facts.validate_sales(doubtful, customers, lookup))
        for a, b in ((facts.fact_rows(checked), mart.fact_sales), (rejected, mart.sales_quarantine)):
            assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0
    finally:
        if before is None:
            spark.conf.unset("snowmart.broadcast.maxBytes")
        else:
            spark.conf.set("snowmart.broadcast.maxBytes", before)


def test_hot_keys_are_looked_for_without_earlier_lookups(spark, monkeypatch):
    from snowmart import jobs
    from snowmart.operators import joins
    from snowmart.plans import facts
    from snowmart.plans.mart import COST_LOOKUP, CUSTOMER_LOOKUP
    folder, searched, search = data_dir("sf0.001"), [], joins.hot_keys
    mart = jobs.mart_for(spark, folder)
    monkeypatch.setattr(joins, "hot_keys", lambda fact, *a: searched.append(fact) or search(fact, *a))
    before = spark.conf.get("snowmart.broadcast.maxBytes", None)
    try:
        spark.conf.set("snowmart.broadcast.maxBytes", "0")
        facts.validate_sales(read_feeds(spark, folder).crm_sales, mart[CUSTOMER_LOOKUP], mart[COST_LOOKUP])
        jobs.sales_detail(spark, folder)
    finally:
        spark.conf.unset("snowmart.broadcast.maxBytes") if before is None else spark.conf.set("snowmart.broadcast.maxBytes", before)
    plans = [fact.select(key)._jdf.queryExecution().optimizedPlan().toString()
             for fact, key in zip(searched, ("sls_cust_key", "customer_id", "product_id"))]
    assert len(plans) == 3 and not any("Join" in plan for plan in plans)


def test_delivery_report_shuffles_no_lines_for_products_that_fit_with_their_category_id(spark):
    from snowmart import jobs
    folder = data_dir("sf0.001")
    want = jobs.delivery_performance(spark, folder).collect()
    # Enough for two ids of each product, too little for a text.
    settings = {"snowmart.broadcast.maxBytes": str(jobs.mart_for(spark, folder).count("dim_product") * 40), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        report = jobs.delivery_performance(spark, folder)
        assert "SortMergeJoin [product_id" not in report._jdf.queryExecution().executedPlan().toString()
        assert report.collect() == want
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_sale_details_shuffle_lines_for_products_only_when_their_own_rows_are_too_large(spark):
    from snowmart import jobs
    mart = jobs.mart_for(spark, data_dir("sf0.001"))
    # Enough for a product's own columns, too little with its category's texts.
    settings = {"snowmart.broadcast.maxBytes": str(mart.count("dim_product") * 160), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = jobs.sales_detail(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin [customer_id" in plan
    assert "SortMergeJoin [product_id" not in plan


def test_daily_totals_take_few_columns_through_the_lookups(spark):
    from snowmart import jobs
    from snowmart.streaming.sales import lines_to_total, read_sales_stream
    folder = data_dir("sf0.001")
    lines = lines_to_total(read_sales_stream(spark, folder), jobs.mart_for(spark, folder))
    assert lines.columns == ["sls_ord_num", "sls_order_dt", "sls_quantity", "sls_sales", "loaded_at"]


def test_streamed_lines_are_looked_up_twice_only_when_in_doubt(spark, tmp_path, monkeypatch):
    from snowmart import jobs
    from snowmart.plans import facts
    from snowmart.plans.mart import CUSTOMER_LOOKUP
    from snowmart.streaming.sales import ingest_sales, read_sales_stream
    folder, looked_up, validate = data_dir("sf0.001"), [], facts.validate_sales
    mart = jobs.mart_for(spark, folder)
    monkeypatch.setattr(facts, "validate_sales", lambda lines, *a: looked_up.append(lines.count()) or validate(lines, *a))
    before = spark.conf.get("snowmart.broadcast.maxBytes", None)
    try:
        spark.conf.set("snowmart.broadcast.maxBytes", str(mart.count(CUSTOMER_LOOKUP) * 50))
        got = ingest_sales(spark, read_sales_stream(spark, folder), mart, str(tmp_path / "stream"))
    finally:
        spark.conf.unset("snowmart.broadcast.maxBytes") if before is None else spark.conf.set("snowmart.broadcast.maxBytes", before)
    assert len(looked_up) == 2 and min(looked_up) < max(looked_up) / 2
    for a, b in zip(got, (mart.fact_sales, mart.sales_quarantine)):
        assert a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_orders_shared_by_customers_count_once_in_each_segment(spark, tmp_path):
    from datetime import date, datetime
    from snowmart import jobs
    from tests.feeds import CRM_SALES, _sale, write_feeds
    from tests.oracle import assert_same
    # Made up for the test: one order number on lines of three customers, two of them in one region.
    shared = [_sale("SO0000000077", "TL-DR-P00-000001", f"CU00000000{n}", date(2021, 1, 1), date(2021, 1, 3), date(2021, 1, 9),
                    1, "10.00", "10.00", datetime(2021, 1, 2)) for n in (1, 3, 4, 4)]
    folder = write_feeds(spark, str(tmp_path / "feeds"), crm_sales=CRM_SALES + shared)
    report = jobs.customer_segment_revenue(spark, folder)
    assert_same(report, folder, "customer_segment_revenue")
    # Parts of a given number are not merged into few large ones, so one task's memory stays bounded.
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
