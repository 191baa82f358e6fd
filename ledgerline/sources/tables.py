"""The twelve wholesale tables: declared schemas and strict, lazy loading.

Every table is one Parquet dataset named after the table inside a folder.
Reading checks the stored schema against the declaration, so a missing
column or a changed type fails the job instead of producing wrong numbers.
Reads are lazy: a report only scans the tables and columns it uses, and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)
_RATE = T.DecimalType(18, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Declared columns and types of each table, in stored order.  The first
# column is the table's identifier.
SCHEMAS: dict[str, T.StructType] = {
    "stock_items": _schema(
        ("stock_item_id", _L), ("stock_item_name", _S), ("supplier_id", _L), ("color", _S),
        ("size", _S), ("brand", _S), ("unit_price", _MONEY), ("recommended_retail_price", _MONEY),
        ("tax_rate", _RATE), ("typical_weight_per_unit", _RATE), ("is_chiller_stock", _B),
        ("marketing_comments", _S), ("search_details", _S), ("last_edited_when", _TS)),
    "people": _schema(
        ("person_id", _L), ("full_name", _S), ("preferred_name", _S), ("is_employee", _B),
        ("is_salesperson", _B), ("phone_number", _S), ("email_address", _S), ("valid_from", _TS)),
    "delivery_methods": _schema(("delivery_method_id", _L), ("delivery_method_name", _S)),
    "cities": _schema(
        ("city_id", _L), ("city_name", _S), ("state_province_code", _S), ("country_id", _L),
        ("country_name", _S), ("iso_alpha3_code", _S), ("iso_numeric_code", _I),
        ("latest_recorded_population", _L)),
    "suppliers": _schema(
        ("supplier_id", _L), ("supplier_name", _S), ("supplier_category", _S),
        ("primary_contact_person_id", _L), ("delivery_method_id", _L), ("delivery_city_id", _L),
        ("phone_number", _S), ("payment_days", _I)),
    "customers": _schema(
        ("customer_id", _L), ("customer_name", _S), ("bill_to_customer_id", _L),
        ("customer_category", _S), ("buying_group", _S), ("primary_contact_person_id", _L),
        ("delivery_method_id", _L), ("delivery_city_id", _L), ("postal_city_id", _L),
        ("credit_limit", _MONEY), ("account_opened_date", _D), ("phone_number", _S),
        ("delivery_address_line1", _S), ("delivery_address_line2", _S),
        ("delivery_postal_code", _S), ("delivery_instructions", _S),
        ("postal_address_line1", _S), ("postal_address_line2", _S), ("postal_postal_code", _S)),
    "sales_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("salesperson_person_id", _L),
        ("picked_by_person_id", _L), ("contact_person_id", _L), ("backorder_order_id", _L),
        ("order_date", _D), ("expected_delivery_date", _D),
        ("customer_purchase_order_number", _S), ("is_undersupply_backordered", _B),
        ("comments", _S), ("picking_completed_when", _TS), ("last_edited_when", _TS)),
    "order_lines": _schema(
        ("order_line_id", _L), ("order_id", _L), ("stock_item_id", _L), ("description", _S),
        ("package_type_id", _L), ("quantity", _I), ("unit_price", _MONEY), ("tax_rate", _RATE),
        ("picked_quantity", _I), ("picking_completed_when", _TS), ("last_edited_when", _TS)),
    "invoices": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("bill_to_customer_id", _L), ("order_id", _L),
        ("delivery_method_id", _L), ("contact_person_id", _L), ("accounts_person_id", _L),
        ("salesperson_person_id", _L), ("packed_by_person_id", _L), ("invoice_date", _D),
        ("is_credit_note", _B), ("delivery_instructions", _S), ("total_dry_items", _I),
        ("total_chiller_items", _I), ("confirmed_delivery_time", _TS), ("last_edited_when", _TS)),
    "invoice_lines": _schema(
        ("invoice_line_id", _L), ("invoice_id", _L), ("stock_item_id", _L), ("description", _S),
        ("package_type_id", _L), ("quantity", _I), ("unit_price", _MONEY), ("tax_rate", _RATE),
        ("tax_amount", _MONEY), ("line_profit", _MONEY), ("extended_price", _MONEY),
        ("last_edited_when", _TS)),
    "customer_transactions": _schema(
        ("customer_transaction_id", _L), ("customer_id", _L), ("transaction_type_id", _L),
        ("invoice_id", _L), ("payment_method_id", _L), ("transaction_date", _D),
        ("amount_excluding_tax", _MONEY), ("tax_amount", _MONEY), ("transaction_amount", _MONEY),
        ("outstanding_balance", _MONEY), ("finalization_date", _D), ("is_finalized", _B),
        ("last_edited_when", _TS)),
    "purchase_orders": _schema(
        ("purchase_order_id", _L), ("supplier_id", _L), ("order_date", _D),
        ("delivery_method_id", _L), ("contact_person_id", _L), ("expected_delivery_date", _D),
        ("supplier_reference", _S), ("is_order_finalized", _B), ("comments", _S),
        ("last_edited_when", _TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Receipts of purchased goods; not part of the load of the twelve tables.
SCHEMAS["purchase_order_lines"] = _schema(
    ("purchase_order_line_id", _L), ("purchase_order_id", _L), ("stock_item_id", _L), ("ordered_quantity", _I),
    ("received_quantity", _I), ("unit_price", _MONEY), ("last_receipt_date", _D), ("is_line_finalized", _B),
    ("last_edited_when", _TS))


def key_column(table: str) -> str:
    """The identifier column of a table (its first declared column)."""
    return SCHEMAS[table].fields[0].name


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def check_schema(table: str, df: DataFrame) -> DataFrame:
    """Fail if a declared column is missing or stored with another type.

    Returns the declared columns in declared order; extra stored columns are
    left out so downstream code sees exactly the declaration.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[table].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in SCHEMAS[table].fields])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table and check it against its declaration."""
    return check_schema(table, spark.read.parquet(table_path(folder, table)))


class Tables:
    """Lazily read, schema-checked tables of one folder.

    ``tables.invoices`` or ``tables["invoices"]`` returns the DataFrame; each
    table is read at most once per instance.  ``Tables.from_frames`` wraps
    DataFrames built elsewhere (tests, streams, other sources).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, {name: check_schema(name, df) for name, df in frames.items()})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(f"unknown table {table}")
        if table not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {table} was not given")
            self._frames[table] = read_table(self.spark, self.folder, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as err:
            raise AttributeError(str(err)) from err


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Tables of ``folder``, read on first use."""
    return Tables(spark, folder)
