"""Warehouse table specifications.

Each of the four base tables has a fixed Spark schema, one key column, its
foreign keys, and the names its raw files use. Raw files bind fields by
position, so ``file_columns`` lists the header names in file order; they
differ from the table's own names only where files say ``product_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and file layout of one warehouse table."""

    name: str
    schema: StructType
    key: str
    file_columns: tuple[str, ...]
    # typed column -> kind: 'date', 'timestamp', 'integer' or 'money'
    typed: dict[str, str] = field(default_factory=dict)
    # reference column -> parent table name
    parents: dict[str, str] = field(default_factory=dict)
    # reference columns that must not be empty, even if a parent's key is
    filled: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_name(self) -> str:
        return f"shop_{self.name}"

    @property
    def landing_name(self) -> str:
        return f"landing_{self.name}"

    @property
    def landing_schema(self) -> StructType:
        """Raw lines: file name, line number, then every field as text."""
        fields = [StructField("file_name", StringType()), StructField("line_no", IntegerType())]
        fields += [StructField(c, StringType()) for c in self.file_columns]
        return StructType(fields)

    def file_to_table(self) -> dict[str, str]:
        return dict(zip(self.file_columns, self.columns))


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


CUSTOMERS = TableSpec(
    name="customers",
    schema=_struct(
        ("customer_id", StringType()),
        ("name", StringType()),
        ("email", StringType()),
        ("signup_date", DateType()),
        ("country", StringType()),
        ("state", StringType()),
        ("city", StringType()),
    ),
    key="customer_id",
    file_columns=("customer_id", "name", "email", "signup_date", "country", "state", "city"),
    typed={"signup_date": "date"},
)

PRODUCTS = TableSpec(
    name="products",
    schema=_struct(
        ("products_id", StringType()),
        ("sku", StringType()),
        ("name", StringType()),
        ("category", StringType()),
        ("price", MONEY),
    ),
    key="products_id",
    file_columns=("product_id", "sku", "name", "category", "price"),
    typed={"price": "money"},
)

ORDERS = TableSpec(
    name="orders",
    schema=_struct(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_date", TimestampNTZType()),
        ("status", StringType()),
        ("payment_method", StringType()),
    ),
    key="order_id",
    file_columns=("order_id", "customer_id", "order_date", "status", "payment_method"),
    typed={"order_date": "timestamp"},
    parents={"customer_id": "customers"},
    filled=("customer_id",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_struct(
        ("order_item_id", StringType()),
        ("order_id", StringType()),
        ("products_id", StringType()),
        ("quantity", IntegerType()),
        ("unit_price", MONEY),
        ("discount", MONEY),
    ),
    key="order_item_id",
    file_columns=("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount"),
    typed={"quantity": "integer", "unit_price": "money", "discount": "money"},
    parents={"order_id": "orders", "products_id": "products"},
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}

# Parents before children: a child's references are checked against the
# parent table as it stands after the parent's own load.
LOAD_ORDER: tuple[str, ...] = ("customers", "products", "orders", "order_items")
