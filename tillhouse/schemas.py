"""Table schemas for every layer.

Each snapshot table is declared once, field by field. Its JSON, silver and raw schemas and the
constraints enforced at load time are all derived from that declaration. The fields act as an
allowlist: any other source data, such as passwords or card numbers, stays in bronze.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

ENTITIES = ("products", "users", "carts")
SOURCE_NAME = "shop_api"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_SILVER_TYPES = {"varchar": "string", "decimal": "double", "int": "bigint"}


@dataclass(frozen=True)
class TableSchema:
    """Column names and Spark types, with an optional surrogate key and partition column."""

    columns: dict[str, str]
    surrogate: str | None = None
    partition_by: str | None = None

    @classmethod
    def of(cls, df: DataFrame, partition_by: str | None = None) -> TableSchema:
        return cls(dict(df.dtypes), partition_by=partition_by)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Field:
    """A column's name, dotted path in the source record and warehouse type."""

    name: str
    path: str
    warehouse_type: str
    is_list: bool = False

    @property
    def silver_type(self) -> str:
        """The silver-layer type, widened to hold values that exceed the warehouse limits."""
        return _SILVER_TYPES.get(
            self.warehouse_type.partition("(")[0], self.warehouse_type
        )

    @property
    def max_length(self) -> int | None:
        base_type, _, size = self.warehouse_type.partition("(")
        return int(size.rstrip(")")) if base_type == "varchar" else None

    @property
    def raw_type(self) -> str:
        return "string" if self.max_length else self.warehouse_type


@dataclass(frozen=True)
class SnapshotTable:
    """A flattened table built from one source entity and overwritten by each snapshot."""

    name: str
    entity: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    control_amount: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def silver(self) -> TableSchema:
        return TableSchema(
            {field.name: field.silver_type for field in self.fields}
            | _INGESTION_COLUMNS
        )

    @property
    def raw(self) -> TableSchema:
        return TableSchema(
            {field.name: field.raw_type for field in self.fields} | _INGESTION_COLUMNS
        )


_INGESTION_COLUMNS = {"ingested_at": "timestamp_ntz", "ingestion_date": "date"}

# Source-to-warehouse field mappings, including the warehouse column limits.
PRODUCTS = SnapshotTable(
    name="products",
    entity="products",
    key=("product_id",),
    control_amount="price",
    fields=(
        Field("product_id", "id", "bigint"),
        Field("title", "title", "varchar(255)"),
        Field("category", "category", "varchar(100)"),
        Field("brand", "brand", "varchar(100)"),
        Field("sku", "sku", "varchar(100)"),
        Field("price", "price", MONEY),
        Field("discount_percentage", "discountPercentage", "decimal(5,2)"),
        Field("rating", "rating", "decimal(3,2)"),
        Field("stock", "stock", "int"),
        Field("weight", "weight", "decimal(10,2)"),
        Field("width", "dimensions.width", "decimal(10,2)"),
        Field("height", "dimensions.height", "decimal(10,2)"),
        Field("depth", "dimensions.depth", "decimal(10,2)"),
        Field("tags", "tags", "varchar(500)", is_list=True),
        Field("warranty_information", "warrantyInformation", "varchar(255)"),
        Field("shipping_information", "shippingInformation", "varchar(255)"),
        Field("availability_status", "availabilityStatus", "varchar(50)"),
        Field("return_policy", "returnPolicy", "varchar(255)"),
        Field("minimum_order_quantity", "minimumOrderQuantity", "int"),
        Field("created_at_source", "meta.createdAt", "timestamp_ntz"),
        Field("updated_at_source", "meta.updatedAt", "timestamp_ntz"),
    ),
)

USERS = SnapshotTable(
    name="users",
    entity="users",
    key=("user_id",),
    fields=(
        Field("user_id", "id", "bigint"),
        Field("first_name", "firstName", "varchar(100)"),
        Field("last_name", "lastName", "varchar(100)"),
        Field("email", "email", "varchar(255)"),
        Field("phone", "phone", "varchar(50)"),
        Field("username", "username", "varchar(100)"),
        Field("age", "age", "int"),
        Field("gender", "gender", "varchar(20)"),
        Field("birth_date", "birthDate", "date"),
        Field("role", "role", "varchar(50)"),
        Field("university", "university", "varchar(255)"),
        Field("company_name", "company.name", "varchar(255)"),
        Field("company_department", "company.department", "varchar(100)"),
        Field("company_title", "company.title", "varchar(100)"),
        Field("address", "address.address", "varchar(255)"),
        Field("city", "address.city", "varchar(100)"),
        Field("state", "address.state", "varchar(100)"),
        Field("state_code", "address.stateCode", "varchar(10)"),
        Field("postal_code", "address.postalCode", "varchar(20)"),
        Field("country", "address.country", "varchar(100)"),
    ),
)

CARTS = SnapshotTable(
    name="carts",
    entity="carts",
    key=("cart_id",),
    control_amount="discounted_total",
    fields=(
        Field("cart_id", "id", "bigint"),
        Field("user_id", "userId", "bigint"),
        Field("total", "total", MONEY),
        Field("discounted_total", "discountedTotal", MONEY),
        Field("total_products", "totalProducts", "int"),
        Field("total_quantity", "totalQuantity", "int"),
    ),
)

# The cart field that holds its line items. LINE_FIELDS paths are relative to the line item.
LINES_PATH = "products"
LINE_FIELDS = (
    Field("product_id", "id", "bigint"),
    Field("title", "title", "varchar(255)"),
    Field("price", "price", MONEY),
    Field("quantity", "quantity", "int"),
    Field("total", "total", MONEY),
    Field("discount_percentage", "discountPercentage", "decimal(5,2)"),
    Field("discounted_total", "discountedTotal", MONEY),
)

CART_ITEMS = SnapshotTable(
    name="cart_items",
    entity="carts",
    key=("cart_id", "product_id"),
    control_amount="discounted_total",
    fields=(Field("cart_id", "id", "bigint"), *LINE_FIELDS),
)

SNAPSHOT_TABLES = {table.name: table for table in (PRODUCTS, USERS, CARTS, CART_ITEMS)}

API_PAGES = TableSchema(
    {
        "request_id": "bigint",
        "ingestion_date": "date",
        "entity": "string",
        "shard": "int",
        "page_skip": "bigint",
        "page_limit": "int",
        "attempt": "int",
        "requested_at": "timestamp_ntz",
        "elapsed_ms": "int",
        "http_status": "int",
        "body": "string",
    }
)

BRONZE_RECORDS = TableSchema(
    {"entity": "string", "ingestion_date": "date", "seq": "bigint", "payload": "string"}
)

DIM_CUSTOMER = TableSchema(
    {
        "customer_key": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "customer_segment": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "created_at": "timestamp_ntz",
    },
    surrogate="customer_key",
)

DIM_PRODUCT = TableSchema(
    {
        "product_key": "bigint",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "brand": "string",
        "created_at": "timestamp_ntz",
    },
    surrogate="product_key",
)

DIM_DATE = TableSchema(
    {
        "date_key": "bigint",
        "full_date": "date",
        "day_number": "int",
        "day_name": "string",
        "week_number": "int",
        "month_number": "int",
        "month_name": "string",
        "quarter_number": "int",
        "year_number": "int",
        "is_weekend": "boolean",
    }
)

FACT_ORDERS = TableSchema(
    {
        "order_key": "bigint",
        "order_id": "string",
        "order_item_id": "string",
        "customer_key": "bigint",
        "product_key": "bigint",
        "order_date_key": "bigint",
        "quantity": "int",
        "unit_price": MONEY,
        "discount_amount": MONEY,
        "gross_amount": MONEY,
        "net_amount": MONEY,
        "order_status": "string",
        "source_system": "string",
        "loaded_at": "timestamp_ntz",
    },
    surrogate="order_key",
    partition_by="order_date_key",
)

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_orders": FACT_ORDERS,
}

RUN_EVENTS = TableSchema(
    {
        "run_id": "bigint",
        "status": "string",
        "event_at": "timestamp_ntz",
        "job_name": "string",
        "source_name": "string",
        "extracted_rows": "bigint",
        "inserted_rows": "bigint",
        "updated_rows": "bigint",
        "rejected_rows": "bigint",
        "error_message": "string",
    }
)

DATASET_TABLES = {
    "api_pages": API_PAGES,
    "bronze_records": BRONZE_RECORDS,
    **{f"silver_{name}": table.silver for name, table in SNAPSHOT_TABLES.items()},
    **STAR_SCHEMAS,
    "run_events": RUN_EVENTS,
    **{f"staged_{name}": table for name, table in STAR_SCHEMAS.items()},
}
