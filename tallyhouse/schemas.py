"""Schemas of the input tables and of the tables maintained by batch loads and streaming jobs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()
PRICE = DecimalType(13, 6)
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
MEAN_AMOUNT = DecimalType(14, 6)
MEAN_TOTAL = DecimalType(24, 6)


def build_struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `columns`."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMER_FIELDS = build_struct(
    customer_id=TEXT,
    gender=TEXT,
    age=TEXT,
    occupation=TEXT,
    city_category=TEXT,
    stay_in_current_city_years=TEXT,
    marital_status=TEXT,
)
PRODUCT_FIELDS = build_struct(
    product_id=TEXT,
    product_category=TEXT,
    price=TEXT,
    store_id=TEXT,
    store_name=TEXT,
    supplier_id=TEXT,
    supplier_name=TEXT,
)
LINE_FIELDS = build_struct(
    order_id=TEXT, order_date=TEXT, customer_id=TEXT, product_id=TEXT, quantity=TEXT
)

# Lineage of a raw row. Each source populates the columns it can; the others are null.
LINEAGE_FIELDS = build_struct(file_id=ID, line_no=ID, arrived_at=TIME)

CUSTOMER_DIM = build_struct(
    customer_id=ID,
    gender=TEXT,
    age=TEXT,
    occupation=TEXT,
    city_category=TEXT,
    stay_in_current_city_years=INT,
    marital_status=INT,
)
PRODUCT_DIM = build_struct(product_id=TEXT, product_category=TEXT)
STORE_DIM = build_struct(store_id=ID, store_name=TEXT)
SUPPLIER_DIM = build_struct(supplier_id=ID, supplier_name=TEXT)
TIME_DIM = build_struct(
    date_id=INT,
    full_date=DATE,
    day=INT,
    is_weekday=BooleanType(),
    month=INT,
    month_name=TEXT,
    quarter=TEXT,
    year=INT,
    season=TEXT,
    half_year=TEXT,
    day_type=TEXT,
)
SALES_FACT = build_struct(
    sales_id=ID,
    date_id=INT,
    customer_id=ID,
    product_id=TEXT,
    store_id=ID,
    supplier_id=ID,
    order_id=ID,
    quantity=INT,
    unit_price=AMOUNT,
    total_sales_amount=AMOUNT,
)

INPUT_TABLES = {
    "transaction_feed": build_struct(
        build_struct(line_no=ID), LINE_FIELDS, arrived_at=TIME
    ),
    "customer_master": build_struct(build_struct(line_no=ID), CUSTOMER_FIELDS),
    "customer_arrivals": build_struct(
        build_struct(line_no=ID), CUSTOMER_FIELDS, arrived_at=TIME
    ),
    "product_master": build_struct(build_struct(line_no=ID), PRODUCT_FIELDS),
    "product_arrivals": build_struct(
        build_struct(line_no=ID), PRODUCT_FIELDS, arrived_at=TIME
    ),
    "csv_files": build_struct(
        file_id=ID, file_kind=TEXT, file_name=TEXT, csv_text=TEXT
    ),
    "sales_fact": SALES_FACT,
    "customer_dim": CUSTOMER_DIM,
    "product_dim": PRODUCT_DIM,
    "store_dim": STORE_DIM,
    "supplier_dim": SUPPLIER_DIM,
}

_WAIT_LINE_FIELDS = build_struct(
    LINEAGE_FIELDS, customer_id=ID, status=TEXT, wait_micros=COUNT, raw=LINE_FIELDS
)
_PRODUCT_MONTH = build_struct(year=INT, month=INT, day_type=TEXT)
_PRODUCT_TOTALS = build_struct(_PRODUCT_MONTH, product_id=TEXT, total_revenue=TOTAL)
_PRODUCT_RANKS = build_struct(
    _PRODUCT_MONTH, product_rank=INT, product_id=TEXT, total_revenue=TOTAL
)
_ORDER_PRODUCTS = build_struct(order_id=ID, product_id=TEXT)
_PRODUCT_PAIRS = build_struct(product_a=TEXT, product_b=TEXT, pair_orders=COUNT)

WAREHOUSE_TABLES = {
    # Star schema tables.
    "customer_dim": build_struct(CUSTOMER_DIM, LINEAGE_FIELDS),
    "product_dim": PRODUCT_DIM,
    "store_dim": STORE_DIM,
    "supplier_dim": SUPPLIER_DIM,
    "time_dim": TIME_DIM,
    "sales_fact": build_struct(
        SALES_FACT, LINEAGE_FIELDS, waited_until=TIME, price_since=TIME
    ),
    # Lookup, staging and quarantine tables used by loads.
    "product_lookup": build_struct(
        PRODUCT_DIM, build_struct(price=PRICE), STORE_DIM, SUPPLIER_DIM, file_id=ID
    ),
    "product_changes": build_struct(
        LINEAGE_FIELDS, product_id=TEXT, price=PRICE, store_id=ID, supplier_id=ID
    ),
    "new_customer_arrivals": INPUT_TABLES["customer_arrivals"],
    "new_product_arrivals": INPUT_TABLES["product_arrivals"],
    "raw_lines": build_struct(build_struct(file_id=ID, line_no=ID), LINE_FIELDS),
    "pending_lines": build_struct(LINEAGE_FIELDS, customer_id=ID, raw=LINE_FIELDS),
    "rejected_lines": build_struct(
        LINEAGE_FIELDS, customer_id=ID, reason=TEXT, raw=LINE_FIELDS, waited_until=TIME
    ),
    "rejected_customers": build_struct(
        LINEAGE_FIELDS, reason=TEXT, raw=CUSTOMER_FIELDS
    ),
    "rejected_products": build_struct(LINEAGE_FIELDS, reason=TEXT, raw=PRODUCT_FIELDS),
    "rejected_files": build_struct(
        file_id=ID, file_kind=TEXT, file_name=TEXT, reason=TEXT
    ),
    # Tables maintained by streaming jobs.
    "arrival_audit": build_struct(
        version=ID,
        arrival_date=DATE,
        fact_lines=COUNT,
        pending_lines=COUNT,
        rejected_lines=COUNT,
        last_sales_id=ID,
    ),
    "waiting_lines": _WAIT_LINE_FIELDS,
    "matched_lines": _WAIT_LINE_FIELDS,
    "expired_lines": _WAIT_LINE_FIELDS,
    "malformed_lines": build_struct(LINEAGE_FIELDS, reason=TEXT, raw=LINE_FIELDS),
    "store_quarter_totals": build_struct(
        store_id=ID, quarter=TEXT, fact_rows=COUNT, total_sales=TOTAL
    ),
    "product_month_totals": _PRODUCT_TOTALS,
    "top_products": _PRODUCT_RANKS,
    "live_month_totals": _PRODUCT_TOTALS,
    "live_ranking": _PRODUCT_RANKS,
    "product_day_totals": build_struct(
        product_id=TEXT, full_date=DATE, daily_sales=TOTAL
    ),
    "spike_alert_changes": build_struct(
        product_id=TEXT,
        full_date=DATE,
        daily_sales=TOTAL,
        earlier_days=INT,
        earlier_avg=MEAN_TOTAL,
        change=COUNT,
    ),
    "order_products": _ORDER_PRODUCTS,
    "bulk_order_products": _ORDER_PRODUCTS,
    "pair_tallies": _PRODUCT_PAIRS,
    "product_pair_changes": build_struct(_PRODUCT_PAIRS, change=COUNT),
    "feed_freshness": build_struct(
        hour_start=TIME,
        lines_in=COUNT,
        undated_lines=COUNT,
        late_lines=COUNT,
        future_lines=COUNT,
        max_delay_days=INT,
    ),
}

# These tables' files are sorted by key so that a small batch can use data skipping instead of a full scan.
SORT_KEYS = {
    "product_day_totals": "product_id",
    "spike_alert_changes": "product_id",
    "order_products": "order_id",
    "pair_tallies": "product_a",
    "product_pair_changes": "product_a",
}

STAR_TABLES = (
    "customer_dim",
    "product_dim",
    "store_dim",
    "supplier_dim",
    "time_dim",
    "sales_fact",
)

# Maximum lengths, in characters, of the text columns in a relational copy of the dimensions.
TEXT_LIMITS = {
    "customer_master": {"gender": 10, "age": 20, "occupation": 50, "city_category": 5},
    "product_master": {
        "product_id": 20,
        "product_category": 50,
        "store_name": 50,
        "supplier_name": 50,
    },
}
