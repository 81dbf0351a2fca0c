"""Small hand-built feeds with the edge cases the loads must handle.

All names, keys and values below are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from snowmart.sources.feeds import FEED_SCHEMAS, OTHER_SCHEMAS

CATEGORY_CODES = [
    ("TL_DR", "Tools", "Drills", "No"),
    ("GD_PL", "Garden", "Planters", "Yes"),
    ("LT_BL", "Lighting", "Bulbs", "Yes"),
]
CATEGORY_ALIAS = [("LT_LB", "LT_BL")]
COUNTRY_MAP = [
    ("United States", "United States", "North America"),
    ("US", "United States", "North America"),
    ("Germany", "Germany", "Europe"),
    ("México", "Mexico", "North America"),
]
PRODUCT_VERSIONS = [
    # two versions; the raw end dates precede the starts
    (1, "TL-DR-P00-000001", "Drill", "10", "R ", date(2020, 1, 1), date(2019, 1, 1)),
    (2, "TL-DR-P00-000001", "Drill Pro", "12", "M ", date(2021, 1, 1), None),
    # two versions with one start: the higher id wins
    (3, "GD-PL-P00-000002", "Planter", "5", "S ", date(2020, 6, 1), None),
    (4, "GD-PL-P00-000002", "Planter XL", " 7", None, date(2020, 6, 1), None),
    # category through the alias table, no cost
    (5, "LT-LB-P00-000003", "Bulb", None, "T ", date(2019, 1, 1), None),
    # category code nobody knows
    (6, "ZZ-QX-P00-000004", "Mystery", "3", "R ", date(2019, 1, 1), None),
    # unparseable cost: rejected
    (7, "TL-DR-P00-000005", "Saw", "n/a", "R ", date(2019, 1, 1), None),
    (8, "TL-DR-P00-000006", "Level", "12,50", "R ", date(2019, 1, 1), None),
]
CRM_CUSTOMERS = [
    (1, "CU000000001", " Ann ", "Lee ", " S", "m", date(2015, 1, 1), 1),
    (5, "CU000000001", "Ann", None, "M", "F", date(2016, 1, 1), 2),
    (2, "CU000000002", "Bob", "Ray", None, "", date(2015, 2, 1), 1),
    (2, "CU000000002", "Bob", "Ray", None, "", date(2015, 2, 1), 1),
    (6, "CU000000003", "Cy", "Doe", "s", "F", date(2016, 3, 1), 2),
    (7, "CU000000004", "  ", "Fox", "x", None, date(2016, 3, 1), 2),
]
ERP_CUSTOMERS = [
    ("CU000000001", date(1990, 5, 20), "Male"),
    ("CU000000002", None, " female"),
    ("CU000000009", date(1980, 1, 1), "M"),
]
ERP_LOCATIONS = [
    ("CU000000001", "  us "),
    ("CU000000002", "Brasil"),
    ("CU000000004", "  "),
    ("CU000000009", "Germany"),
]


def _sale(order, prd, cust, od, ship, due, qty, amount, price, loaded):
    return (order, prd, cust, od, ship, due, qty, None if amount is None else D(amount),
            None if price is None else D(price), loaded)


CRM_SALES = [
    # before the first version: product known, cost NULL
    _sale("SO0000000001", "TL-DR-P00-000001", "CU000000001", date(2019, 12, 31), date(2020, 1, 5),
          date(2020, 1, 10), 1, "100.00", "100.00", datetime(2020, 1, 1, 8)),
    # last day of the first period: cost 10
    _sale("SO0000000002", "TL-DR-P00-000001", "CU000000001", date(2020, 12, 31), date(2021, 1, 11),
          date(2021, 1, 10), 3, "100.00", "33.33", datetime(2021, 1, 1, 9)),
    # first day of the second period: cost 12; the line comes twice and both stay
    _sale("SO0000000003", "TL-DR-P00-000001", "CU000000002", date(2021, 1, 1), date(2021, 1, 3),
          date(2021, 1, 20), 2, "30.00", "15.00", datetime(2021, 3, 1, 10)),
    _sale("SO0000000003", "TL-DR-P00-000001", "CU000000002", date(2021, 1, 1), date(2021, 1, 3),
          date(2021, 1, 20), 2, "30.00", "15.00", datetime(2021, 3, 1, 10)),
    # unknown product
    _sale("SO0000000004", "XX-YY-P99-999999", "CU000000001", date(2021, 2, 1), date(2021, 2, 2),
          date(2021, 2, 10), 1, "5.00", "5.00", datetime(2021, 2, 1, 11)),
    # unknown customer and no ship date: two reasons
    _sale("SO0000000005", "GD-PL-P00-000002", "CU999999999", date(2021, 2, 1), None,
          date(2021, 2, 10), 1, "5.00", "5.00", datetime(2021, 2, 1, 12)),
    # order number longer than the declared 20 characters
    _sale("SO000000000000000000006", "GD-PL-P00-000002", "CU000000001", date(2021, 2, 1),
          date(2021, 2, 2), date(2021, 2, 10), 1, "5.00", "5.00", datetime(2021, 2, 1, 13)),
    # product through the alias, NULL cost period; customer without a location row
    _sale("SO0000000007", "LT-LB-P00-000003", "CU000000003", date(2021, 5, 5), date(2021, 5, 6),
          date(2021, 5, 20), 4, "20.00", "5.00", datetime(2021, 8, 1, 14)),
    # shipped before ordered, price below cost
    _sale("SO0000000008", "GD-PL-P00-000002", "CU000000002", date(2021, 6, 1), date(2021, 5, 30),
          date(2021, 6, 20), 2, "10.00", "5.00", datetime(2021, 6, 2, 15)),
    # blank-country customer, missing quantity
    _sale("SO0000000009", "GD-PL-P00-000002", "CU000000004", date(2021, 6, 1), date(2021, 6, 3),
          date(2021, 6, 20), None, "10.00", "5.00", datetime(2021, 6, 2, 16)),
]

#: One customer moves and returns, another only changes spelling; a copy, a corrected record and a blank country.
LOCATION_EXTRACTS = [
    (1, "CU000000001", "US", date(2015, 1, 1)), (1, "CU000000001", "US", date(2015, 1, 1)),
    (2, "CU000000001", "Brasil", date(2018, 1, 1)), (3, "CU000000001", " us ", date(2020, 7, 1)),
    (4, "CU000000002", "Brasil", date(2015, 1, 1)), (5, "CU000000002", " Brasil", date(2018, 1, 1)),
    (6, "CU000000003", "US", date(2018, 1, 1)), (7, "CU000000003", None, date(2018, 1, 1)),
    (8, "CU000000003", "", date(2020, 7, 1)), (9, "CU999999999", "Norge", date(2023, 1, 1)),
]

FEEDS = {
    "category_codes": CATEGORY_CODES,
    "category_alias": CATEGORY_ALIAS,
    "country_map": COUNTRY_MAP,
    "product_versions": PRODUCT_VERSIONS,
    "crm_customers": CRM_CUSTOMERS,
    "erp_customers": ERP_CUSTOMERS,
    "erp_locations": ERP_LOCATIONS,
    "crm_sales": CRM_SALES,
    "erp_location_extracts": LOCATION_EXTRACTS,
}


def write_feeds(spark, folder: str, **replace) -> str:
    """Write the feeds (with any replaced row lists) as one Parquet table each under ``folder``."""
    for name, rows in {**FEEDS, **replace}.items():
        spark.createDataFrame(rows, (FEED_SCHEMAS | OTHER_SCHEMAS)[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
