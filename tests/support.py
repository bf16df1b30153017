"""Helpers for building inputs and comparing results."""

import csv
import io
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from platemark.schemas import FIELDS, TABLE_SCHEMAS
from platemark.sources.tables import Star
from platemark.sql_text import statement
from platemark.workspace import session_settings

settings = session_settings

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2025, 1, 6, 12)
DEFAULT_RECORD = dict(
    zip(
        FIELDS,
        [
            "1",
            "Inn",
            "North",
            "10001",
            "Grill",
            "2023-03-04",
            "5",
            "A",
            "Dust",
            "Critical",
        ],
    )
)


def arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and rows given as tuples or dicts."""
    columns = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_raw_df(spark, batches):
    """Build raw inspections from a mapping of batch ID to per-row ``DEFAULT_RECORD`` overrides."""
    rows = [
        DEFAULT_RECORD | overrides | {"batch_id": batch_id, "landed_at": NOON}
        for batch_id, records in batches.items()
        for overrides in records
    ]
    rows_with_ids = [
        row | {"row_id": row_id} for row_id, row in enumerate(rows, start=1)
    ]
    return make_df(spark, TABLE_SCHEMAS["raw_inspections"], rows_with_ids)


def make_facts_df(spark, facts):
    """Build a fact DataFrame from per-row overrides of the default column values."""
    defaults = {
        "restaurant_id": "1",
        "location_id": 1,
        "inspection_date": date(2023, 3, 4),
    }
    rows = [
        defaults | {"inspection_id": key} | fact
        for key, fact in enumerate(facts, start=1)
    ]
    return make_df(spark, TABLE_SCHEMAS["fact_inspection"], rows)


def make_star_from_facts(spark, facts):
    """Build a single-borough star schema, using each restaurant's ID as its name and category."""
    restaurant_ids = {fact.get("restaurant_id", "1") for fact in facts}
    return Star(
        make_df(
            spark,
            TABLE_SCHEMAS["dim_restaurant"],
            [(key, key, key) for key in restaurant_ids],
        ),
        make_df(spark, TABLE_SCHEMAS["dim_location"], [(1, "North", "10001")]),
        make_facts_df(spark, facts),
    )


def csv_text(records, line_terminator="\r\n"):
    """Serialize records as landing-file CSV text with a header row."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([FIELDS, *records])
    return buffer.getvalue()


def write_tables(data_dir, tables):
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(schema, tables.get(name, []))
        pq.write_table(table, Path(data_dir) / f"{name}.parquet", row_group_size=100)
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_multiset(rows):
    """Return rows as an unordered multiset, with floats rounded to ten significant digits."""
    if isinstance(rows, pa.Table):
        rows = [row.values() for row in rows.to_pylist()]
    elif hasattr(rows, "collect"):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(df, data_dir, query_name):
    expected = run_sql(data_dir, statement(query_name))
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
