"""Command-line interface. Commands exit with code 1 if a batch is missing, skipped or rejected."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from platemark.cleaning.faults import NO_FAULTS, FaultConfig
from platemark.cleaning.records import CleaningRules
from platemark.functions.dates import DAY_FIRST_SLASHES, EXTRA_DATE_FORMATS, MONTH_FIRST
from platemark.plans import etl, sharing
from platemark.plans.ingestion import ingest, load_source_pages
from platemark.plans.rebuild import rebuild
from platemark.plans.reporting import publish_reports
from platemark.registry import all_queries
from platemark.schemas import TABLE_SCHEMAS
from platemark.sources.database import JDBC_URL_KEY, Database
from platemark.sources.landing import BATCH_PREFIX
from platemark.sources.store import Store
from platemark.warehouse import relational
from platemark.warehouse.loading import Load
from platemark.warehouse.removal import delete_with_cascade
from platemark.warehouse.tables import compact, get_star
from platemark.workspace import get_or_create_session


def _run(spark: SparkSession, args: Namespace) -> int:
    """Ingest a batch from the API and load it into the warehouse."""
    settings = etl.Settings(
        source=args.source,
        lake=args.lake,
        staging=args.staging,
        warehouse=args.warehouse,
        record_limit=args.limit,
        page_size=args.page_size,
        batch_prefix=args.batch_prefix,
        faults=_build_fault_config(args),
        rules=_build_cleaning_rules(args),
        only_unseen=args.only_unseen,
    )
    load = etl.run(spark, settings)
    return 0 if load and load.took_every_batch() else 1


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Ingest a batch from the API into the landing zone and print its path."""
    pages = load_source_pages(spark, args.source, args.limit, args.page_size)
    result = ingest(
        pages, args.lake, args.limit, _build_fault_config(args), args.batch_prefix
    )
    batch_paths = list(result.new_locations())
    print(*batch_paths, sep="\n")
    return 0 if batch_paths else 1


def _etl(spark: SparkSession, args: Namespace) -> int:
    """Stage, clean and load batches from the landing zone."""
    staging = Store(spark, args.staging)
    warehouse = Store(spark, args.warehouse)
    load = etl.run_etl(
        args.locations,
        staging,
        warehouse,
        _build_cleaning_rules(args),
        args.only_unseen,
    )
    return 0 if load.took_every_batch() else 1


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Load unprocessed raw batches into the warehouse. Safe to rerun after an interruption."""
    raw = spark.read.schema(TABLE_SCHEMAS["raw_inspections"]).parquet(args.raw)
    rebuild(Store(spark, args.warehouse), raw)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess rows quarantined for invalid dates, loading those the given rules can parse."""
    load = Load(
        _open_existing_warehouse(spark, args).begin(), _build_cleaning_rules(args)
    )
    load.add_quarantined_rows()
    load.publish()


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Load new raw batches into the star schema at spark.platemark.jdbc.url (created if absent)."""
    database = Database(
        spark, spark.conf.get(JDBC_URL_KEY), connections=args.connections
    )
    initial_snapshot = (
        _open_existing_warehouse(spark, args).current() if args.warehouse else None
    )
    relational.start_warehouse(
        database, initial_snapshot and get_star(initial_snapshot)
    )
    raw = spark.read.schema(TABLE_SCHEMAS["raw_inspections"]).parquet(args.raw)
    relational.load_warehouse(database, raw, _build_cleaning_rules(args))


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the requested restaurants and locations, cascading to their fact rows."""
    requests_df = spark.read.schema(TABLE_SCHEMAS["removal_requests"]).parquet(
        args.requests
    )
    delete_with_cascade(_open_existing_warehouse(spark, args), requests_df)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the warehouse tables and print the directories that are no longer used."""
    warehouse = _open_existing_warehouse(spark, args)
    compact(warehouse)
    print(*warehouse.unused_folders(), sep="\n")


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the six warehouse reports and show the first rows of each."""
    reports = publish_reports(
        _open_existing_warehouse(spark, args), Store(spark, args.out)
    )
    for name in sorted(reports.tables):
        print(name)
        reports.table(name).show(truncate=False)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    sharing.register_views(_open_existing_warehouse(spark, args), args.namespace)
    _write_or_show(spark.sql(args.statement), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse as one denormalized table and print the output path."""
    print(
        sharing.export_flat(
            _open_existing_warehouse(spark, args), Store(spark, args.out)
        )
    )


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the three star schema tables in the database at spark.platemark.jdbc.url."""
    database = Database(
        spark, spark.conf.get(JDBC_URL_KEY), connections=args.connections
    )
    sharing.mirror(_open_existing_warehouse(spark, args), database, args.namespace)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    query = all_queries()[args.name]
    if args.home and "home" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} keeps no tables, so it takes no --home")
    options = {"home": args.home} if args.home else {}
    _write_or_show(query(spark, args.data, **options), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Store:
    """Open the warehouse, exiting if it has no tables.

    Otherwise a mistyped path would be read as an empty warehouse and wipe downstream outputs.
    """
    warehouse = Store(spark, args.warehouse)
    if not warehouse.current().tables:
        raise SystemExit(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _build_fault_config(args: Namespace) -> FaultConfig:
    return NO_FAULTS if args.no_faults else FaultConfig(seed=args.seed)


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    base_formats = DAY_FIRST_SLASHES if args.day_first else MONTH_FIRST
    return CleaningRules(
        score_fill=None if args.null_scores else 0,
        date_spellings=(
            base_formats + EXTRA_DATE_FORMATS if args.more_dates else base_formats
        ),
    )


def _build_parser() -> ArgumentParser:
    source_parser = ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", required=True, help="the service's URL, or a page log"
    )
    source_parser.add_argument(
        "--lake", required=True, help="where batches land, under raw/"
    )
    source_parser.add_argument(
        "--batch-prefix", default=BATCH_PREFIX, help="starts each batch's name"
    )
    source_parser.add_argument(
        "--limit", type=int, help="records to fetch (default: all)"
    )
    source_parser.add_argument(
        "--page-size", type=int, default=1000, help="records per request"
    )
    source_parser.add_argument(
        "--seed", type=int, default=0, help="fixes the test faults"
    )
    source_parser.add_argument(
        "--no-faults", action="store_true", help="land the records undirtied"
    )

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )

    rules_parser = ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--day-first", action="store_true", help="read 04/03 as 4 March"
    )
    rules_parser.add_argument(
        "--more-dates", action="store_true", help="also read dates like 5 Mar 2023"
    )
    rules_parser.add_argument(
        "--null-scores", action="store_true", help="bad scores are null, not 0"
    )

    load_parser = ArgumentParser(
        add_help=False, parents=[warehouse_parser, rules_parser]
    )
    load_parser.add_argument(
        "--staging", required=True, help="the staging table's folder"
    )
    load_parser.add_argument(
        "--only-unseen", action="store_true", help="never store a fact twice"
    )

    namespace_parser = ArgumentParser(add_help=False, parents=[warehouse_parser])
    namespace_parser.add_argument(
        "--namespace", default="presentation", help="qualifies the tables' names"
    )

    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", help="write Parquet to this new folder instead of showing rows"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    parser = ArgumentParser(prog="platemark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=inspect.getdoc(handler)
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("run", _run, source_parser, load_parser)
    add_command("ingest", _ingest, source_parser)
    add_command("etl", _etl, load_parser).add_argument(
        "locations", nargs="+", help="paths or patterns"
    )
    add_command("rebuild", _rebuild, warehouse_parser).add_argument(
        "raw", help="a table of raw rows"
    )
    add_command("replay", _replay, warehouse_parser, rules_parser)
    database_parser = add_command("load-database", _load_database, rules_parser)
    database_parser.add_argument("raw", help="a table of raw rows")
    database_parser.add_argument(
        "--warehouse", help="the warehouse that a new database starts from"
    )
    database_parser.add_argument("--connections", type=int, default=8)
    add_command("delete", _delete, warehouse_parser).add_argument(
        "requests", help="a table of requests"
    )
    add_command("compact", _compact, warehouse_parser)
    add_command("report", _report, warehouse_parser).add_argument(
        "out", help="the reports' folder"
    )
    add_command("sql", _sql, namespace_parser, output_parser).add_argument("statement")
    add_command("export", _export, warehouse_parser).add_argument(
        "out", help="the export's folder"
    )
    add_command("mirror", _mirror, namespace_parser).add_argument(
        "--connections", type=int, default=8
    )
    query_parser = add_command("query", _query, output_parser)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see below"
    )
    query_parser.add_argument("data", help="the data folder")
    query_parser.add_argument(
        "--home", help="where the query keeps its tables, and resumes from"
    )
    query_parser.formatter_class, query_parser.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    return parser


def _format_query_list() -> str:
    docstrings = (
        (name, inspect.getdoc(query)) for name, query in all_queries().items()
    )
    return "\n".join(
        f"{name}\n    {docstring.splitlines()[0]}" for name, docstring in docstrings
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, or a new one, and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("platemark").setLevel(logging.INFO)
    return args.action(get_or_create_session(args.command), args) or 0
