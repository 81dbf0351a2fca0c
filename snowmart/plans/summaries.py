"""Stored sales summaries: which ones to keep within a row budget, and reports answered from them.

Every set of attributes is a grouping, and a summary by more attributes can
answer a report by fewer. The finest summary is always stored. The others are
chosen greedily by how many rows they save over all groupings.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snowmart.functions import expressions as X
from snowmart.operators.joins import lookup_join
from snowmart.plans.mart import Mart
from snowmart.plans.reports import product_categories
from snowmart.sources.tables import read_table, write_table

ATTRIBUTES = ["product_key", "category", "country", "region", "order_month", "order_year"]
#: A coarser attribute that follows from a finer one, so that it adds no groups beside it.
FOLLOWS = {"product_key": "category", "country": "region", "order_month": "order_year"}
MEASURES = ["lines", "quantity", "sales_amount"]
GROUPINGS = [frozenset(g) for n in range(len(ATTRIBUTES) + 1) for g in combinations(ATTRIBUTES, n)]
FINEST = frozenset(ATTRIBUTES)
#: More than there are countries, and than months up to the year 9999.
PLACES, MONTHS = 1 << 20, 120_000


def name_of(grouping: frozenset[str]) -> str:
    return ",".join(a for a in ATTRIBUTES if a in grouping)


def finest_summary(mart: Mart) -> DataFrame:
    """Lines, quantity and amount by all attributes; lines are summed by their keys before any name is looked up."""
    sums = mart.fact_sales.groupBy("product_id", "location_id", F.expr("order_date_id DIV 100").cast("int").alias("_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("quantity"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"))
    named = lookup_join(sums, product_categories(mart), "product_id", dim_rows=mart.count("dim_product"))
    named = lookup_join(named, mart.dim_location.select("location_id", "country", "region"), "location_id",
                        dim_rows=mart.count("dim_location"))
    return named.withColumn("order_month", X.key_to_date(F.col("_month") * 100 + 1)).withColumn(
        "order_year", F.year("order_month")).select(*ATTRIBUTES, *MEASURES)


def summed_by(summary: DataFrame, grouping: frozenset[str]) -> DataFrame:
    """A summary rolled up to the attributes of ``grouping``."""
    return summary.groupBy(*[a for a in ATTRIBUTES if a in grouping]).agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").cast("decimal(38,2)").alias("sales_amount"))


def group_rows(finest: DataFrame) -> dict[frozenset[str], int]:
    """How many groups each grouping has. Those that differ only in attributes that follow from others are counted once.

    Groupings by product are counted inside each product, whose places and
    months are few, so the summary is shuffled once for all of them. The others
    are counted from the few groups that remain without the product.
    """
    def with_following(grouping: frozenset[str]) -> frozenset[str]:
        return grouping | {coarse for fine, coarse in FOLLOWS.items() if fine in grouping}

    counted = sorted({with_following(g) for g in GROUPINGS}, key=name_of)
    by_product = [g for g in counted if "product_key" in g]
    sums = rows_by_product(finest, by_product).first()
    rows = {g: sums[name_of(g)] or 0 for g in by_product}
    others = [a for a in ATTRIBUTES if a != "product_key"]
    # The grouping id has one bit for each attribute that is summed over, the first attribute's highest.
    ids = {sum(1 << i for i, a in enumerate(reversed(others)) if a not in g): g for g in counted if "product_key" not in g}
    sets = [[F.col(a) for a in others if a in g] for g in ids.values()]
    groups = finest.select(*others).distinct().groupingSets(sets, *others).agg(F.grouping_id().alias("id"))
    rows |= {ids[r["id"]]: r["count"] for r in groups.groupBy("id").count().collect()}
    return {g: rows.get(with_following(g), 0) if g else 1 for g in GROUPINGS}


def rows_by_product(finest: DataFrame, groupings: list[frozenset[str]]) -> DataFrame:
    """One row with the number of groups of each grouping, all of which hold the product and what follows from it."""
    # Countries and regions get small numbers, so that a product's place and month fit one integer.
    places = finest.select("country", "region").distinct().collect()
    regions = {region: n for n, region in enumerate({p["region"] for p in places})}
    numbered = finest.sparkSession.createDataFrame(
        [(p["country"], p["region"], n, regions[p["region"]]) for n, p in enumerate(places)],
        "_country string, _region string, _place long, _area long")
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("region").eqNullSafe(F.col("_region"))
    month = F.year("order_month") * 12 + F.month("order_month") - 1
    code = (F.col("_area") * PLACES + F.col("_place")) * MONTHS + month
    products = finest.join(F.broadcast(numbered), same).groupBy("product_key").agg(F.collect_set(code).alias("codes"))

    def groups(grouping: frozenset[str]) -> Column:
        place = f"c DIV {MONTHS}" if "country" in grouping else f"c DIV {MONTHS * PLACES}" if "region" in grouping else "0L"
        time = f"c % {MONTHS}" if "order_month" in grouping else f"c % {MONTHS} DIV 12" if "order_year" in grouping else "0L"
        return F.expr(f"sum(size(array_distinct(transform(codes, c -> ({place}) * {MONTHS} + {time}))))")

    return products.agg(*[groups(g).alias(name_of(g)) for g in groupings])


def answering(grouping: frozenset[str], kept: list[frozenset[str]], rows: dict[frozenset[str], int]) -> frozenset[str]:
    """The smallest of the ``kept`` summaries that holds all attributes of ``grouping``."""
    return min((s for s in kept if grouping <= s), key=lambda s: (rows[s], name_of(s)))


def choose_summaries(rows: dict[frozenset[str], int], budget_share: float) -> list[frozenset[str]]:
    """The groupings to store, in the order chosen.

    Each step takes the one that saves most rows over all groupings and fits
    the rest of the budget, ``budget_share`` times the finest summary's rows.
    """
    kept, left = [FINEST], budget_share * rows[FINEST]
    while True:
        cost = {g: rows[answering(g, kept, rows)] for g in GROUPINGS}
        saving = {c: sum(max(cost[g] - rows[c], 0) for g in GROUPINGS if g <= c) for c in GROUPINGS if rows[c] <= left and c not in kept}
        best = min(saving, key=lambda c: (-saving[c], rows[c], name_of(c)), default=None)
        if best is None or saving[best] == 0:
            return kept
        kept.append(best)
        left -= rows[best]


@dataclass
class SummaryStore:
    """Summaries stored under ``path``, one folder each, and the number of groups of every grouping."""

    spark: SparkSession
    path: str
    kept: list[frozenset[str]]
    rows: dict[frozenset[str], int]

    def folder(self, grouping: frozenset[str]) -> str:
        return f"{self.path}/{name_of(grouping).replace(',', '-') or 'total'}"

    def summary(self, grouping: frozenset[str]) -> DataFrame:
        return read_table(self.spark, self.folder(grouping))

    def report(self, *attributes: str) -> DataFrame:
        """Lines, quantity and amount by ``attributes``, read from the smallest summary that has them."""
        grouping = frozenset(attributes)
        if not grouping <= FINEST:
            raise ValueError(f"unknown attributes {sorted(grouping - FINEST)}")
        return summed_by(self.summary(answering(grouping, self.kept, self.rows)), grouping)

    def overview(self) -> DataFrame:
        """Each grouping's size, whether it is stored, which summary answers it, and the total read back from that one."""
        totals = {s: self.summary(s).agg(F.sum("sales_amount")).first()[0] for s in self.kept}
        answers = {g: answering(g, self.kept, self.rows) for g in GROUPINGS}
        return self.spark.createDataFrame(
            [(name_of(g), self.rows[g], g in self.kept, name_of(s), totals[s]) for g, s in answers.items()],
            "grouping string, group_rows bigint, stored boolean, answered_from string, sales_amount decimal(38,2)")


def store_summaries(mart: Mart, path: str, budget_share: float = 0.5) -> SummaryStore:
    """Choose the summaries worth their rows and store them, each made from the smallest one stored before it."""
    store = SummaryStore(mart.spark, path, [], {})

    def write(summary: DataFrame, grouping: frozenset[str]) -> None:
        write_table(summary, store.folder(grouping))
        store.kept.append(grouping)

    write(finest_summary(mart), FINEST)
    store.rows = group_rows(store.summary(FINEST))
    for grouping in choose_summaries(store.rows, budget_share)[1:]:
        write(store.report(*grouping), grouping)
    return store
