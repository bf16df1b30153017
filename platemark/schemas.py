"""Schemas of the records and tables shared between jobs."""

from collections.abc import Iterable

# The ten fields of a landed record, in file order.
FIELDS = (
    "restaurant_id",
    "name",
    "borough",
    "zipcode",
    "category",
    "inspection_date",
    "score",
    "grade",
    "violation_description",
    "critical_flag",
)

# The source API's names for the same ten fields.
SERVICE_FIELDS = (
    "camis",
    "dba",
    "boro",
    "zipcode",
    "cuisine_description",
    "inspection_date",
    "score",
    "grade",
    "violation_description",
    "critical_flag",
)


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in names)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, such as those in this module."""
    return [column.split()[0] for column in schema.split(",")]


RECORD_SCHEMA = build_string_schema(FIELDS)
SERVICE_RECORD_SCHEMA = build_string_schema(SERVICE_FIELDS)
PAGE_SCHEMA = (
    "request_id bigint, run_id bigint, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)
LANDED_FILE_SCHEMA = "file_id bigint, batch_id bigint, landed_at timestamp_ntz, file_key string, content string"
RESTAURANT_SCHEMA = "restaurant_id string, name string, category string"
LOCATION = "location_id bigint, borough string, zipcode string"
FACT_SCHEMA = (
    "inspection_id bigint, restaurant_id string, location_id bigint, inspection_date date, "
    "score int, grade string, violation_description string, critical_flag string"
)
REMOVAL_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, restaurant_id string, location_id bigint"

# The tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "api_pages": PAGE_SCHEMA,
    "api_records": f"record_id bigint, {SERVICE_RECORD_SCHEMA}",
    "landed_files": LANDED_FILE_SCHEMA,
    "raw_inspections": f"row_id bigint, batch_id bigint, landed_at timestamp_ntz, {RECORD_SCHEMA}",
    "dim_restaurant": RESTAURANT_SCHEMA,
    "dim_location": LOCATION,
    "fact_inspection": FACT_SCHEMA,
    "draft_restaurant": RESTAURANT_SCHEMA,
    "draft_location": LOCATION,
    "draft_fact": FACT_SCHEMA,
    "removal_requests": REMOVAL_REQUEST_SCHEMA,
}
