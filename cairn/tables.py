"""Declarations of the marketplace feeds: raw names, staged names, types, widths, keys, checks.

Every rule the library enforces or profiles is derived from these declarations, so a change to a
feed is made in one place.  Raw tables hold every column as nullable text, exactly as delivered;
the staged tables carry the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One feed column.

    ``kind`` is ``text``, ``smallint``, ``int``, ``decimal`` or ``timestamp``.  ``width`` limits
    text columns in Unicode code points.  ``required`` columns may not be NULL once staged.
    ``staged`` renames the column in the staged table (the feed misspells two product columns).
    ``check`` is a predicate that the parsed value must satisfy: ``positive`` or ``non_negative``.
    """

    name: str
    kind: str = "text"
    width: int | None = None
    required: bool = False
    staged: str | None = None
    check: str | None = None

    @property
    def staged_name(self) -> str:
        return self.staged or self.name

    @property
    def typed(self) -> bool:
        return self.kind != "text"

    @property
    def spark_type(self) -> T.DataType:
        return {
            "text": T.StringType(),
            "smallint": T.ShortType(),
            "int": T.IntegerType(),
            "decimal": T.DecimalType(10, 2),
            "timestamp": T.TimestampNTZType(),
        }[self.kind]


@dataclass(frozen=True)
class Feed:
    """A raw feed and the staged table it becomes."""

    raw_name: str
    staged_name: str
    file_name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])


# Feed files are named as the marketplace publishes them; load_raw_layer accepts other names.
ORDERS = Feed(
    raw_name="raw_orders",
    staged_name="orders",
    file_name="olist_orders_dataset.csv",
    columns=(
        Column("order_id", width=32, required=True),
        Column("customer_id", width=32, required=True),
        Column("order_status", width=20, required=True),
        Column("order_purchase_timestamp", kind="timestamp", required=True),
        Column("order_approved_at", kind="timestamp"),
        Column("order_delivered_carrier_date", kind="timestamp"),
        Column("order_delivered_customer_date", kind="timestamp"),
        Column("order_estimated_delivery_date", kind="timestamp"),
    ),
    key=("order_id",),
)

CUSTOMERS = Feed(
    raw_name="raw_customers",
    staged_name="customers",
    file_name="olist_customers_dataset.csv",
    columns=(
        Column("customer_id", width=32, required=True),
        Column("customer_unique_id", width=32, required=True),
        Column("customer_zip_code_prefix", width=5),
        Column("customer_city", width=100, required=True),
        Column("customer_state", width=2, required=True),
    ),
    key=("customer_id",),
)

ORDER_ITEMS = Feed(
    raw_name="raw_order_items",
    staged_name="order_items",
    file_name="olist_order_items_dataset.csv",
    columns=(
        Column("order_id", width=32, required=True),
        Column("order_item_id", kind="smallint", required=True),
        Column("product_id", width=32, required=True),
        Column("seller_id", width=32, required=True),
        Column("shipping_limit_date", kind="timestamp", required=True),
        Column("price", kind="decimal", required=True, check="positive"),
        Column("freight_value", kind="decimal", required=True, check="non_negative"),
    ),
    key=("order_id", "order_item_id"),
)

PRODUCTS = Feed(
    raw_name="raw_products",
    staged_name="products",
    file_name="olist_products_dataset.csv",
    columns=(
        Column("product_id", width=32, required=True),
        Column("product_category_name", width=100),
        Column("product_name_lenght", kind="smallint", staged="product_name_length"),
        Column("product_description_lenght", kind="smallint", staged="product_description_length"),
        Column("product_photos_qty", kind="smallint"),
        Column("product_weight_g", kind="int"),
        Column("product_length_cm", kind="smallint"),
        Column("product_height_cm", kind="smallint"),
        Column("product_width_cm", kind="smallint"),
    ),
    key=("product_id",),
)

CATEGORY_TRANSLATION = Feed(
    raw_name="product_category_name_translation",
    staged_name="product_category_name_translation",
    file_name="product_category_name_translation.csv",
    columns=(
        Column("product_category_name", width=100, required=True),
        Column("product_category_name_english", width=100, required=True),
    ),
    key=("product_category_name",),
)

SELLERS = Feed(
    raw_name="raw_sellers",
    staged_name="sellers",
    file_name="olist_sellers_dataset.csv",
    columns=(
        Column("seller_id", width=32, required=True),
        Column("seller_zip_code_prefix", width=5),
        Column("seller_city", width=100, required=True),
        Column("seller_state", width=2, required=True),
    ),
    key=("seller_id",),
)

# The loader's log of delivered orders, and payments and reviews.  An order has several of each, so
# they have no key; jobs read what they need of them.
ORDER_ARRIVALS = Feed(
    raw_name="raw_order_arrivals",
    staged_name="order_arrivals",
    file_name="order_arrivals.csv",
    columns=(Column("order_id"), Column("feed_batch", kind="int"), Column("received_at", kind="timestamp")),
)
ORDER_PAYMENTS = Feed(
    raw_name="raw_order_payments",
    staged_name="order_payments",
    file_name="olist_order_payments_dataset.csv",
    columns=(
        Column("order_id", required=True),
        Column("payment_sequential"),
        Column("payment_type"),
        Column("payment_installments"),
        Column("payment_value", kind="decimal", required=True),
    ),
)
ORDER_REVIEWS = Feed(
    raw_name="raw_order_reviews",
    staged_name="order_reviews",
    file_name="olist_order_reviews_dataset.csv",
    columns=(
        Column("review_id"),
        Column("order_id"),
        Column("review_score", kind="smallint"),
        Column("review_creation_date", kind="timestamp"),
        Column("review_answer_timestamp", kind="timestamp"),
    ),
)

# The feeds that are landed, profiled and staged together.
FEEDS: tuple[Feed, ...] = (ORDERS, CUSTOMERS, ORDER_ITEMS, PRODUCTS, CATEGORY_TRANSLATION)
FEEDS_BY_RAW_NAME = {f.raw_name: f for f in FEEDS}
FEEDS_BY_STAGED_NAME = {f.staged_name: f for f in FEEDS}
