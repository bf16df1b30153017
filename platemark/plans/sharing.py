"""Views and exports of the current warehouse for SQL users, BI tools and external databases."""

from platemark.reports.joins import denormalize_facts
from platemark.schemas import TABLE_SCHEMAS
from platemark.sources.catalog import register_view
from platemark.sources.database import Database
from platemark.sources.layout import WIDE_EXPORT, write_wide_export
from platemark.sources.store import Store
from platemark.sources.tables import STAR_TABLES
from platemark.warehouse.tables import LOAD_LOG, LOAD_LOG_SCHEMA, get_star


def register_views(warehouse: Store, namespace: str) -> None:
    """Register the star schema tables and the load log as ``<namespace>.<table>`` views.

    No data is copied. The views stay pinned to this warehouse version until registered again.
    """
    snapshot = warehouse.current()
    for name in STAR_TABLES:
        register_view(snapshot, namespace, name, TABLE_SCHEMAS[name])
    register_view(snapshot, namespace, LOAD_LOG, LOAD_LOG_SCHEMA)


def export_flat(warehouse: Store, export_store: Store) -> str:
    """Overwrite the denormalized fact export and return its Parquet directory."""
    write_wide_export(export_store, denormalize_facts(get_star(warehouse.current())))
    return export_store.current().folders(WIDE_EXPORT)[0]


def mirror(warehouse: Store, database: Database, namespace: str) -> None:
    """Overwrite the three star schema tables in a database namespace, one at a time."""
    for name, df in zip(STAR_TABLES, get_star(warehouse.current())):
        database.replace(f"{namespace}.{name}", df)
