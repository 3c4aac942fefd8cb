"""Input table schemas and model feature groups."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

COLUMN_TYPES = {
    "row_id": "bigint",
    "future_id": "bigint",
    "store": "bigint",
    "day_of_week": "int",
    "sale_date": "date",
    "sales": "int",
    "customers": "int",
    "is_open": "int",
    "promo": "int",
    "state_holiday": "string",
    "school_holiday": "int",
    "received_at": "timestamp",
    "store_type": "string",
    "assortment": "string",
    "competition_distance": "double",
    "competition_since_month": "int",
    "competition_since_year": "int",
    "promo2": "int",
    "promo2_since_week": "int",
    "promo2_since_year": "int",
    "promo_interval": "string",
    "sale_year": "int",
    "sale_month": "int",
    "week_of_year": "int",
    "competition_open": "double",
    "promo_open": "double",
    "lag1": "double",
    "lag7": "double",
    "rolling_3": "double",
    "rolling_7": "double",
    "diff1": "double",
    "diff7": "double",
    "label": "double",
    "update_id": "bigint",
    "updated_at": "timestamp",
    "upload_id": "bigint",
    "row_no": "int",
    "requested": "string",
    "uploaded_at": "timestamp",
    "file_id": "bigint",
    "kind": "string",
    "file_name": "string",
    "arrived_at": "timestamp",
    "body": "string",
}

# Maps each column name to its header in the source CSV files.
CSV_HEADERS = {
    "future_id": "Id",
    "store": "Store",
    "day_of_week": "DayOfWeek",
    "sale_date": "Date",
    "sales": "Sales",
    "customers": "Customers",
    "is_open": "Open",
    "promo": "Promo",
    "state_holiday": "StateHoliday",
    "school_holiday": "SchoolHoliday",
    "store_type": "StoreType",
    "assortment": "Assortment",
    "competition_distance": "CompetitionDistance",
    "competition_since_month": "CompetitionOpenSinceMonth",
    "competition_since_year": "CompetitionOpenSinceYear",
    "promo2": "Promo2",
    "promo2_since_week": "Promo2SinceWeek",
    "promo2_since_year": "Promo2SinceYear",
    "promo_interval": "PromoInterval",
    "sale_year": "Year",
    "sale_month": "Month",
    "week_of_year": "WeekOfYear",
    "competition_open": "competition_open",
    "promo_open": "PromoOpen",
    "lag1": "lag1",
    "lag7": "lag7",
    "rolling_3": "rolling_3",
    "rolling_7": "rolling_7",
    "diff1": "diff1",
    "diff7": "diff7",
}

# Surrogate keys that distinguish otherwise identical rows.
ROW_ID_COLUMNS = ("row_id", "future_id")

REPORT_COLUMNS = (
    "store",
    "day_of_week",
    "sale_date",
    "sales",
    "customers",
    "is_open",
    "promo",
    "state_holiday",
    "school_holiday",
)
FUTURE_DAY_COLUMNS = tuple(
    name for name in REPORT_COLUMNS if name not in ("sales", "customers")
)
STORE_ATTRIBUTES = (
    "store_type",
    "assortment",
    "competition_distance",
    "competition_since_month",
    "competition_since_year",
    "promo2",
    "promo2_since_week",
    "promo2_since_year",
    "promo_interval",
)

# Model features, grouped by how they are preprocessed.
IMPUTED_INPUTS = (
    "competition_distance",
    "promo2_since_week",
    "promo2_since_year",
    "promo_open",
)
ONE_HOT_INPUTS = ("promo_interval", "state_holiday")
ORDINAL_INPUTS = ("store_type", "assortment")
LAG_INPUTS = ("lag1", "lag7", "rolling_3", "rolling_7", "diff1", "diff7")
TEXT_INPUTS = (*ONE_HOT_INPUTS, *ORDINAL_INPUTS)

MODEL_INPUTS = (
    "store",
    "day_of_week",
    "is_open",
    "promo",
    "state_holiday",
    "school_holiday",
    "store_type",
    "assortment",
    "competition_distance",
    "promo2",
    "promo2_since_week",
    "promo2_since_year",
    "promo_interval",
    "sale_year",
    "sale_month",
    "week_of_year",
    "competition_open",
    "promo_open",
    *LAG_INPUTS,
)
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in TEXT_INPUTS)
PASSTHROUGH_INPUTS = tuple(
    name
    for name in MODEL_INPUTS
    if name not in (*IMPUTED_INPUTS, *TEXT_INPUTS, *LAG_INPUTS)
)


def ddl(columns: Iterable[str]) -> str:
    """Return the Spark DDL schema string for ``columns``, using their declared types."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


@dataclass(frozen=True)
class TableSpec:
    """Schema of a table or CSV file. Rows missing a value for any of ``keys`` are invalid."""

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ddl(self.columns)


STORE_DAYS = TableSpec(
    "store_days", ("row_id", *REPORT_COLUMNS, "received_at"), ("row_id",)
)
STORES = TableSpec("stores", ("store", *STORE_ATTRIBUTES), ("store",))
FUTURE_DAYS = TableSpec(
    "future_days",
    ("future_id", *FUTURE_DAY_COLUMNS),
    ("future_id", "store", "sale_date"),
)
DAY_UPDATES = TableSpec(
    "day_updates",
    ("update_id", "row_id", *REPORT_COLUMNS, "updated_at"),
    ("update_id", "row_id"),
)
UPLOADS = TableSpec(
    "uploads", ("upload_id", "requested", "file_name", "uploaded_at"), ("upload_id",)
)
UPLOAD_ROWS = TableSpec(
    "upload_rows", ("upload_id", "row_no", *MODEL_INPUTS), ("upload_id", "row_no")
)
CSV_FILES = TableSpec(
    "csv_files", ("file_id", "kind", "file_name", "arrived_at", "body"), ("file_id",)
)

HISTORY_FILE = TableSpec("history", REPORT_COLUMNS, ("store", "sale_date"))
SCORING_FILE = TableSpec("scoring", MODEL_INPUTS)

# Expected schema for each kind of source file.
FILE_LAYOUTS = {
    "history": HISTORY_FILE,
    "future": FUTURE_DAYS,
    "stores": STORES,
    "scoring": SCORING_FILE,
}


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
