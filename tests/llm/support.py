"""Helpers for building small text tables in tests. All texts here are synthetic."""

import duckdb
import pyarrow.parquet as pq

from platemark.llm.tables import TEXT_TABLE_SCHEMAS
from platemark.sql_text import statement
from tests.support import arrow_table, make_df

# Names the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "count",
    "digest",
    "runs",
    "best",
    "root",
    "a.b",
)


def make_text(count, start=0, stem="w"):
    """Return a text of ``count`` distinct words."""
    return " ".join(f"{stem}{i}" for i in range(start, start + count))


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) pairs, or from texts with their index as id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, "doc_id bigint, text string", pairs)


def with_conflicting_columns(df, *extra_names):
    return df.selectExpr(
        "*",
        *(f"'kept' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)),
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "kept" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_text_tables(data_dir, **tables):
    """Write every text table to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in TEXT_TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_fixture_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_statement(data_dir, name):
    with duckdb.connect() as connection:
        for table in TEXT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement(name)).to_arrow_table()
