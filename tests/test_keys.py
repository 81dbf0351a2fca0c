"""Distributed surrogate keys: dense, in code-point order, independent of partitioning."""

from pyspark.sql import functions as F

from snowmart.operators.keys import assign_keys


def _keys(spark, n):
    # Made-up business keys with mixed case and a non-ASCII letter.
    return spark.range(n).select(F.concat(F.lit("K"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("k")) \
        .unionByName(spark.createDataFrame([("a",), ("Z",), ("é",)], "k string"))


def test_keys_are_dense_and_ordered(spark):
    df = _keys(spark, 500)
    got = assign_keys(df, ["k"], "id").orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 504))
    assert [r.k for r in got] == sorted((r.k for r in got), key=lambda s: s.encode("utf-8"))


def test_many_ranges_give_the_same_numbering_as_one(spark):
    df = _keys(spark, 20000)
    one = dict(assign_keys(df, ["k"], "id").select("k", "id").collect())
    many = dict(assign_keys(df.repartition(13), ["k"], "id", rows_per_bucket=500, sample_size=512)
                .select("k", "id").collect())
    assert one == many and sorted(one.values()) == list(range(1, 20004))


def test_composite_keys_and_offset(spark):
    df = spark.range(3000).select((F.col("id") % 7).alias("a"), F.col("id").alias("b"))
    got = assign_keys(df, ["a", "b"], "id", start=101, rows_per_bucket=200, sample_size=256).collect()
    order = sorted(got, key=lambda r: (r.a, r.b))
    assert [r.id for r in order] == list(range(101, 3101))


def test_keys_never_share_one_task(spark):
    df = spark.range(1000).selectExpr("cast(id as string) AS k")
    plan = assign_keys(df, ["k"], "id")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_hot_keys_with_a_share_below_what_the_pass_takes(spark):
    from snowmart.operators.joins import salt_buckets

    fact = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN -1 ELSE id END AS k")
    hot = {r._hot_key: r._buckets for r in salt_buckets(fact, "k", 1 / 12_000, 6000).collect()}
    assert hot[-1] == 2000 and all(n <= 3 for k, n in hot.items() if k != -1)
