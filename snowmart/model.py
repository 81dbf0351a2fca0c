"""Declared layout of the sales mart: seven tables, their keys and constraints.

The specs drive the typed writes, the constraint checks and the audits, so
every job agrees on one set of column names, types, lengths and keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SCHEMA_NAME = "gold"

MONEY = T.DecimalType(18, 2)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None  # declared text length, in characters
    default: object = None  # value filled in when a load omits the column
    additive: bool | None = None  # for measures: whether summing across rows means anything


@dataclass(frozen=True)
class ForeignKey:
    name: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    kind: str  # "dimension" or "fact"
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    business_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.nullable) for c in self.columns])


def _c(name, dtype, nullable=False, max_length=None, default=None, additive=None):
    return Column(name, dtype, nullable, max_length, default, additive)


INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()

DIM_TIME = TableSpec(
    "dim_time",
    "dimension",
    (
        _c("date_id", INT),
        _c("full_date", DATE),
        _c("day", INT),
        _c("month", INT),
        _c("year", INT),
        _c("quarter", INT),
        _c("day_of_week", INT),
        _c("day_name", STR, max_length=20),
        _c("month_name", STR, max_length=20),
        _c("week_of_year", INT),
    ),
    primary_key=("date_id",),
)

DIM_CATEGORY = TableSpec(
    "dim_category",
    "dimension",
    (
        _c("category_id", INT),
        _c("category", STR, max_length=100),
        _c("subcategory", STR, max_length=100),
        _c("maintenance_flag", STR, max_length=3),
    ),
    primary_key=("category_id",),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    "dimension",
    (
        _c("customer_id", INT),
        _c("customer_key", STR, max_length=50),
        _c("first_name", STR, True, 100),
        _c("last_name", STR, True, 100),
        _c("gender", STR, True, 10),
        _c("marital_status", STR, True, 10),
        _c("birth_date", DATE, True),
    ),
    primary_key=("customer_id",),
    business_key=("customer_key",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    "dimension",
    (
        _c("location_id", INT),
        _c("country", STR, max_length=100),
        _c("region", STR, max_length=50),
    ),
    primary_key=("location_id",),
    business_key=("country",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    "dimension",
    (
        _c("product_id", INT),
        _c("product_key", STR, max_length=50),
        _c("product_name", STR, max_length=200),
        _c("product_line", STR, True, 50),
        _c("category_id", INT),
    ),
    primary_key=("product_id",),
    business_key=("product_key",),
    foreign_keys=(ForeignKey("FK_PRODUCT_CATEGORY", "category_id", "dim_category", "category_id"),),
)

FACT_SALES = TableSpec(
    "fact_sales",
    "fact",
    (
        _c("order_id", STR, max_length=20),
        _c("customer_id", INT),
        _c("product_id", INT),
        _c("order_date_id", INT),
        _c("ship_date_id", INT),
        _c("due_date_id", INT),
        _c("location_id", INT),
        _c("quantity", INT, additive=True),
        _c("sales_amount", MONEY, additive=True),
        _c("unit_price", MONEY, additive=False),
        _c("unit_cost", MONEY, True, additive=False),
        _c("days_to_ship", INT, True),
        _c("days_to_due", INT, True),
    ),
    foreign_keys=(
        ForeignKey("FK_SALES_CUSTOMER", "customer_id", "dim_customer", "customer_id"),
        ForeignKey("FK_SALES_PRODUCT", "product_id", "dim_product", "product_id"),
        ForeignKey("FK_SALES_ORDER_DATE", "order_date_id", "dim_time", "date_id"),
        ForeignKey("FK_SALES_SHIP_DATE", "ship_date_id", "dim_time", "date_id"),
        ForeignKey("FK_SALES_DUE_DATE", "due_date_id", "dim_time", "date_id"),
        ForeignKey("FK_SALES_LOCATION", "location_id", "dim_location", "location_id"),
    ),
)

FACT_PRODUCT_PRICE = TableSpec(
    "fact_product_price",
    "fact",
    (
        _c("product_price_id", INT),
        _c("product_id", INT),
        _c("start_date_id", INT),
        _c("end_date_id", INT, True),
        _c("cost", MONEY, True),
        _c("is_current", T.BooleanType(), default=False),
    ),
    primary_key=("product_price_id",),
    business_key=("product_id", "start_date_id"),
    foreign_keys=(
        ForeignKey("FK_PRICE_PRODUCT", "product_id", "dim_product", "product_id"),
        ForeignKey("FK_PRICE_START_DATE", "start_date_id", "dim_time", "date_id"),
        ForeignKey("FK_PRICE_END_DATE", "end_date_id", "dim_time", "date_id"),
    ),
)

# Dimensions first: this is the load order, and the order of the catalog listing.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        DIM_TIME,
        DIM_CATEGORY,
        DIM_CUSTOMER,
        DIM_LOCATION,
        DIM_PRODUCT,
        FACT_PRODUCT_PRICE,
        FACT_SALES,
    )
}

DIMENSIONS = [t for t in TABLES.values() if t.kind == "dimension"]
FACTS = [t for t in TABLES.values() if t.kind == "fact"]

FOREIGN_KEYS: list[tuple[str, ForeignKey]] = [
    (t.name, fk) for t in TABLES.values() for fk in t.foreign_keys
]

# Documented value lists of mart columns.
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("dim_category", "maintenance_flag"): ("Yes", "No"),
    ("dim_customer", "gender"): ("Male", "Female", "Unknown"),
    ("dim_customer", "marital_status"): ("Single", "Married"),
    ("dim_location", "region"): ("North America", "Europe", "Pacific"),
    ("dim_product", "product_line"): ("R", "M", "S", "T"),
}

# Value lists whose column may also be NULL; elsewhere NULL is outside the list.
NULL_ALLOWED_DOMAINS = {("dim_customer", "marital_status"), ("dim_product", "product_line")}


def apply_defaults(df, spec: TableSpec):
    """Fill the declared default of every column the rows omit.

    Only an omitted column is filled: an explicit NULL in a present column
    stays NULL and is reported by the NULL checks.
    """
    from pyspark.sql import functions as F

    for c in spec.columns:
        if c.name not in df.columns and c.default is not None:
            df = df.withColumn(c.name, F.lit(c.default).cast(c.dtype))
    return df


def conform(df, spec: TableSpec):
    """Select a table's declared columns, in declared order, cast to declared types."""
    return df.select([df[c.name].cast(c.dtype).alias(c.name) for c in spec.columns])
