"""Declared schema of the store's operational tables.

Every table is described once here: its Spark schema (the names used by the
warehouse code), which columns are required, the declared text lengths, the
money columns with their declared precision, unique columns, foreign keys and
column defaults.  The data-quality jobs, the file loader and the warehouse
builders all read these declarations instead of repeating them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(12, 2)

# Load order of the operational tables: parents before children.
LOAD_LEVELS: dict[str, int] = {
    "categories": 1,
    "customers": 1,
    "suppliers": 1,
    "employees": 1,
    "products": 2,
    "sales_orders": 2,
    "purchase_orders": 2,
    "order_lines": 3,
    "shipments": 3,
    "invoices": 3,
    "purchase_lines": 3,
    "payments": 4,
}


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


# Declared money type of the source system: DECIMAL(10,2), so the largest
# absolute value it can hold is below 10**8.
MONEY_LIMIT = 100_000_000

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "categories",
            (("category_id", LONG), ("name", STR)),
            required=("category_id", "name"),
            max_length={"name": 100},
        ),
        TableSpec(
            "customers",
            (("customer_id", LONG), ("name", STR), ("email", STR), ("phone", STR), ("address", STR)),
            required=("customer_id", "name"),
            max_length={"name": 100, "email": 100, "phone": 20},
        ),
        TableSpec(
            "suppliers",
            (("supplier_id", LONG), ("name", STR), ("contact", STR), ("phone", STR), ("email", STR)),
            required=("supplier_id", "name"),
            max_length={"name": 100, "contact": 100, "phone": 20, "email": 100},
        ),
        TableSpec(
            "employees",
            (("employee_id", LONG), ("name", STR), ("job_title", STR), ("hire_date", DATE)),
            required=("employee_id", "name"),
            max_length={"name": 100, "job_title": 50},
        ),
        TableSpec(
            "products",
            (
                ("product_id", LONG),
                ("name", STR),
                ("price", MONEY),
                ("stock", INT),
                ("category_id", LONG),
                ("supplier_id", LONG),
            ),
            required=("product_id", "name", "price"),
            max_length={"name": 100},
            money=("price",),
            foreign_keys=(
                ForeignKey("category_id", "categories", "category_id"),
                ForeignKey("supplier_id", "suppliers", "supplier_id"),
            ),
            defaults={"stock": 0},
        ),
        TableSpec(
            "sales_orders",
            (
                ("order_id", LONG),
                ("order_date", DATE),
                ("customer_id", LONG),
                ("employee_id", LONG),
                ("status", STR),
            ),
            required=("order_id", "order_date"),
            max_length={"status": 20},
            foreign_keys=(
                ForeignKey("customer_id", "customers", "customer_id"),
                ForeignKey("employee_id", "employees", "employee_id"),
            ),
            defaults={"status": "Pendiente"},
        ),
        TableSpec(
            "order_lines",
            (
                ("line_id", LONG),
                ("order_id", LONG),
                ("product_id", LONG),
                ("quantity", INT),
                ("unit_price", MONEY),
            ),
            required=("line_id", "quantity", "unit_price"),
            money=("unit_price",),
            foreign_keys=(
                ForeignKey("order_id", "sales_orders", "order_id"),
                ForeignKey("product_id", "products", "product_id"),
            ),
        ),
        TableSpec(
            "invoices",
            (("invoice_id", LONG), ("order_id", LONG), ("invoice_date", DATE), ("total", MONEY)),
            required=("invoice_id", "invoice_date", "total"),
            money=("total",),
            unique=("order_id",),
            foreign_keys=(ForeignKey("order_id", "sales_orders", "order_id"),),
        ),
        TableSpec(
            "payments",
            (
                ("payment_id", LONG),
                ("invoice_id", LONG),
                ("payment_date", DATE),
                ("amount", MONEY),
                ("method", STR),
            ),
            required=("payment_id", "payment_date", "amount"),
            max_length={"method": 50},
            money=("amount",),
            foreign_keys=(ForeignKey("invoice_id", "invoices", "invoice_id"),),
        ),
        TableSpec(
            "shipments",
            (
                ("shipment_id", LONG),
                ("order_id", LONG),
                ("ship_date", DATE),
                ("delivery_date", DATE),
                ("status", STR),
            ),
            required=("shipment_id",),
            max_length={"status": 20},
            unique=("order_id",),
            foreign_keys=(ForeignKey("order_id", "sales_orders", "order_id"),),
        ),
        TableSpec(
            "purchase_orders",
            (
                ("purchase_order_id", LONG),
                ("supplier_id", LONG),
                ("order_date", DATE),
                ("status", STR),
            ),
            required=("purchase_order_id", "order_date"),
            max_length={"status": 20},
            foreign_keys=(ForeignKey("supplier_id", "suppliers", "supplier_id"),),
            defaults={"status": "Pendiente"},
        ),
        TableSpec(
            "purchase_lines",
            (
                ("line_id", LONG),
                ("purchase_order_id", LONG),
                ("product_id", LONG),
                ("quantity", INT),
                ("unit_cost", MONEY),
            ),
            required=("line_id", "quantity"),
            money=("unit_cost",),
            foreign_keys=(
                ForeignKey("purchase_order_id", "purchase_orders", "purchase_order_id"),
                ForeignKey("product_id", "products", "product_id"),
            ),
        ),
        TableSpec(
            "purchase_receipts",
            (
                ("receipt_id", LONG),
                ("purchase_line_id", LONG),
                ("receipt_date", DATE),
                ("quantity", INT),
            ),
            required=("receipt_id", "quantity"),
            foreign_keys=(ForeignKey("purchase_line_id", "purchase_lines", "line_id"),),
        ),
    ]
}

# Check order used by the quality reports: the order the source DDL declares them.
CHECK_ORDER = [
    "categories",
    "customers",
    "suppliers",
    "employees",
    "products",
    "sales_orders",
    "order_lines",
    "invoices",
    "payments",
    "shipments",
    "purchase_orders",
    "purchase_lines",
]
