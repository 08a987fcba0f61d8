"""Warehouse table definitions: columns, keys and constraints."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillroll.functions.amounts import truncate_to_decimal

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(10, 2)
PERCENTAGE = DecimalType(5, 2)
RATING = DecimalType(3, 1)

# Default SQL expressions for columns missing from the DataFrame being written. They apply to all tables.
COLUMN_DEFAULTS = {
    "timezone": "''",
    "region": "''",
    "_version": "1",
    "loaded_at": "current_timestamp()",
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


class EmptyTableError(ValueError):
    """Raised when a job would overwrite valid data with an empty dataset."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise an error listing all missing columns, if any. Names are case-sensitive, and extra columns are allowed."""
    actual_columns = set(df.columns)
    if missing := [name for name in names if name not in actual_columns]:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def require_rows(df: DataFrame, description: str) -> None:
    """Raise an error if the DataFrame is empty."""
    if df.isEmpty():
        raise EmptyTableError(f"{description} is empty")


@dataclass(frozen=True)
class TableSpec:
    """A table's name and schema, with the constraints that audits check.

    The first column is the primary key. A foreign key has the same name as its parent's primary key. If ``stored_by``
    is set, the table is partitioned on its first entry, a date column, and sorted by the rest within each date.
    """

    name: str
    columns: Mapping[str, DataType]
    parents: tuple["TableSpec", ...] = ()
    required: tuple[str, ...] = ()
    stored_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type.simpleString()}"
            for name, data_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so that Spark can optimise away joins against it."""
        null_columns = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in self.columns.items()
        )
        return spark.range(1).select(*null_columns).limit(0)

    def plus(self, **columns: DataType) -> "TableSpec":
        """Return a copy of this spec with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    def by_date(self, date_column: str, *sort_columns: str) -> "TableSpec":
        """Return a copy of this spec partitioned on ``date_column`` and sorted by ``sort_columns`` within each date."""
        return replace(self, stored_by=(date_column, *sort_columns))

    def without(self, *names: str) -> "TableSpec":
        """Return a copy of this spec with the given columns dropped."""
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name not in names
            },
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform a DataFrame to this schema by column name: reorder, cast, add defaults and drop extra columns."""
        require_columns(
            df, (name for name in self.columns if name not in COLUMN_DEFAULTS)
        )
        source_types = {field.name: field.dataType for field in df.schema}
        return df.select(
            *(
                _cast_column(name, source_types.get(name), target_type)
                for name, target_type in self.columns.items()
            )
        )


def _cast_column(
    name: str, source_type: DataType | None, target_type: DataType
) -> Column | str:
    if source_type == target_type:
        return name
    if source_type == DOUBLE and isinstance(target_type, DecimalType):
        return truncate_to_decimal(
            name, target_type.precision, target_type.scale
        ).alias(name)
    value_sql = COLUMN_DEFAULTS[name] if source_type is None else f"`{name}`"
    return expr(f"cast({value_sql} AS {target_type.simpleString()})").alias(name)


# Sales file columns as (CSV header, raw table column name, data type).
SALES_FILE_COLUMNS = (
    ("Invoice ID", "invoice_id", TEXT),
    ("Branch", "branch", TEXT),
    ("City", "city", TEXT),
    ("Customer type", "customer_type", TEXT),
    ("Gender", "gender", TEXT),
    ("Product line", "product_line", TEXT),
    ("Unit price", "unit_price", DOUBLE),
    ("Quantity", "quantity", INT),
    ("Tax 5%", "tax_5percent", DOUBLE),
    ("Total", "total", DOUBLE),
    ("Date", "sale_date", TEXT),
    ("Time", "sale_time", TEXT),
    ("Payment", "payment", TEXT),
    ("cogs", "cogs", DOUBLE),
    ("gross margin percentage", "gross_margin_percent", DOUBLE),
    ("gross income", "gross_income", DOUBLE),
    ("Rating", "rating", DOUBLE),
)
SALES_HEADERS = {name: header for header, name, _ in SALES_FILE_COLUMNS}
SALES_COLUMNS = {name: data_type for _, name, data_type in SALES_FILE_COLUMNS}
CATEGORY_COLUMNS = (
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "payment",
)

RAW_SALES = TableSpec(
    "raw_sales",
    dict(src_seq=BIGINT, **SALES_COLUMNS, loaded_at=TIMESTAMP),
    stored_by=("sale_date", "invoice_id", "src_seq"),
)

CITIES = TableSpec("cities", dict(city_id=TEXT, city=TEXT))
CUSTOMER_TYPES = TableSpec(
    "customer_types", dict(customer_type_id=TEXT, type_name=TEXT)
)
GENDERS = TableSpec("genders", dict(gender_id=TEXT, gender_name=TEXT))
PRODUCT_LINES = TableSpec("product_lines", dict(product_line_id=TEXT, line_name=TEXT))
PAYMENT_METHODS = TableSpec(
    "payment_methods", dict(payment_method_id=TEXT, method_name=TEXT)
)
CUSTOMERS = TableSpec(
    "customers",
    dict(customer_id=BIGINT, customer_type_id=TEXT, gender_id=TEXT),
    parents=(CUSTOMER_TYPES, GENDERS),
)
BRANCHES = TableSpec(
    "branches", dict(branch_id=TEXT, branch_name=TEXT, city_id=TEXT), parents=(CITIES,)
)
PRODUCTS = TableSpec(
    "products",
    dict(product_id=BIGINT, product_line_id=TEXT, unit_price=MONEY),
    parents=(PRODUCT_LINES,),
)
INVOICES = TableSpec(
    "invoices",
    dict(
        invoice_id=TEXT,
        branch_id=TEXT,
        customer_id=BIGINT,
        date=DATE,
        time=TEXT,
        payment_method_id=TEXT,
        rating=RATING,
    ),
    parents=(BRANCHES, CUSTOMERS, PAYMENT_METHODS),
    stored_by=("date", "invoice_id"),
)
INVOICE_ITEMS = TableSpec(
    "invoice_items",
    dict(
        item_id=BIGINT,
        invoice_id=TEXT,
        product_id=BIGINT,
        quantity=BIGINT,
        tax_amount=MONEY,
        total=MONEY,
        cogs=MONEY,
        gross_margin_percentage=PERCENTAGE,
        gross_income=MONEY,
    ),
    parents=(INVOICES, PRODUCTS),
)

DIM_CITIES = TableSpec(
    "dim_cities",
    dict(city_id=TEXT, city_name=TEXT, timezone=TEXT, _version=BIGINT),
    required=("city_name",),
)
DIM_BRANCHES = TableSpec(
    "dim_branches",
    dict(
        branch_id=TEXT,
        branch_name=TEXT,
        city_id=TEXT,
        city_name=TEXT,
        region=TEXT,
        _version=BIGINT,
    ),
    parents=(DIM_CITIES,),
    required=("branch_name", "city_name"),
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    dict(customer_id=TEXT, customer_type=TEXT, gender=TEXT, _version=BIGINT),
    required=("customer_type", "gender"),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    dict(product_id=TEXT, product_line=TEXT, price_segment=TEXT, _version=BIGINT),
    required=("product_line",),
)
DIM_PAYMENT_METHODS = TableSpec(
    "dim_payment_methods",
    dict(payment_id=TEXT, payment_type=TEXT, _version=BIGINT),
    required=("payment_type",),
)
DIM_TIME = TableSpec(
    "dim_time",
    dict(
        date_id=DATE,
        day_of_week=TINYINT,
        is_weekend=TINYINT,
        month=TINYINT,
        quarter=TINYINT,
        year=SMALLINT,
        is_holiday=TINYINT,
        holiday_name=TEXT,
        _version=BIGINT,
    ),
    required=("day_of_week", "is_weekend", "month", "quarter", "year", "is_holiday"),
)
FACT_SALES = TableSpec(
    "fact_sales",
    dict(
        sale_id=BIGINT,
        branch_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        payment_id=TEXT,
        date_id=DATE,
        invoice_id=TEXT,
        quantity=BIGINT,
        unit_price=MONEY,
        tax_amount=MONEY,
        total_amount=MONEY,
        cogs=MONEY,
        gross_margin_percent=PERCENTAGE,
        gross_income=MONEY,
        rating=RATING,
        loaded_at=TIMESTAMP,
    ),
    parents=(DIM_BRANCHES, DIM_CUSTOMERS, DIM_PRODUCTS, DIM_PAYMENT_METHODS, DIM_TIME),
    required=(
        "invoice_id",
        "quantity",
        "unit_price",
        "tax_amount",
        "total_amount",
        "cogs",
    ),
)

LOOKUP_TABLES = (CITIES, CUSTOMER_TYPES, GENDERS, PRODUCT_LINES, PAYMENT_METHODS)
NORMALISED_TABLES = (
    *LOOKUP_TABLES,
    CUSTOMERS,
    BRANCHES,
    PRODUCTS,
    INVOICES,
    INVOICE_ITEMS,
)
DIMENSIONS = (
    DIM_CITIES,
    DIM_BRANCHES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_PAYMENT_METHODS,
    DIM_TIME,
)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
