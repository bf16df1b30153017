"""Parse logged API responses into numbered records.

A page log has one row per request (``schemas.PAGE_SCHEMA``). A run is a single ingestion that reads
pages in offset order and stops at the first empty or failed page.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.operators.joins import lookup
from platemark.operators.numbering import with_prefix_sum, with_row_number
from platemark.operators.sizes import ensure_parallelism
from platemark.schemas import FIELDS, SERVICE_FIELDS, SERVICE_RECORD_SCHEMA
from platemark.workspace import materialize, report_findings

# Defaults for landed fields that are missing from the API response.
FIELD_DEFAULTS = {
    "restaurant_id": "",
    "name": "Unknown",
    "borough": "Unknown",
    "zipcode": "",
    "category": "General",
    "inspection_date": "2023-01-01T00:00:00.000",
    "score": "",
    "grade": "",
    "violation_description": "None",
    "critical_flag": "Not Applicable",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_landed_fields(records: DataFrame) -> DataFrame:
    """Rename API fields to match the landing schema and fill nulls with defaults."""
    passthrough_cols = [name for name in records.columns if name not in SERVICE_FIELDS]
    landed_cols = (
        F.coalesce(source, F.lit(FIELD_DEFAULTS[name])).alias(name)
        for source, name in zip(SERVICE_FIELDS, FIELDS)
    )
    return records.select(*passthrough_cols, *landed_cols)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with a parsed ``records`` array.

    ``records`` is null unless the status is 200 and the body is a well-formed array of objects.
    """
    # from_json accepts a single object as an array and ignores trailing text. To reject both, wrap
    # the body in an outer array ending in a random sentinel that the body cannot mask or forge.
    sentinel = uuid4().hex
    wrapped = F.concat(
        F.lit("["), "body", F.lit(f',[{{"{SERVICE_FIELDS[0]}":"{sentinel}"}}]]')
    )
    parsed = F.from_json(
        wrapped, f"array<array<struct<{SERVICE_RECORD_SCHEMA}>>>", _STRICT_JSON_OPTIONS
    )

    def extract_valid_page(outer: Column) -> Column:
        page = F.get(outer, 0)
        trailer = F.get(F.get(outer, 1), 0)
        return F.when(
            (trailer[SERVICE_FIELDS[0]] == sentinel) & F.forall(page, F.isnotnull), page
        )

    # Bind the parsed value to a lambda variable so that the body is parsed only once.
    records = F.when(
        F.col("http_status") == 200, F.transform(F.array(parsed), extract_valid_page)[0]
    )
    return (
        ensure_parallelism(pages, "request_id")
        .withColumn("records", records)
        .drop("body")
    )


def scan_pages(pages: DataFrame, target: int | None = None) -> DataFrame:
    """Return each run's records, numbered by ``record_no`` and optionally limited to ``target``.

    Retried pages use the latest response. Runs truncated by a failed page are reported and keep
    the records preceding the failure.

    Each body is parsed once, unless ``parse_pages`` has already been applied. Page selection and
    record offsets are computed on a lightweight index, so no task has to hold an entire run.
    """
    if "body" in pages.columns:
        pages = materialize(parse_pages(limit_pages_per_run(pages, target)))
    index = _build_page_index(pages)
    if target is not None:
        index = index.filter(F.col("records_before") < target)
    failed_pages = index.filter(F.isnull("records"))
    report_findings(failed_pages.drop("records"), "runs_cut_short")

    join_keys = ["run_id", "page_offset", "request_id"]
    record_offsets = index.filter(F.col("records") > 0).select(
        *join_keys, "records_before"
    )
    record_no = F.col("records_before") + F.col("place") + 1
    records = (
        pages.join(record_offsets, join_keys)
        .select(
            "run_id", "records_before", F.posexplode("records").alias("place", "record")
        )
        .select("run_id", record_no.alias("record_no"), "record.*")
    )
    return records if target is None else records.filter(F.col("record_no") <= target)


def summarize_runs(pages: DataFrame) -> DataFrame:
    """Return each run's request, retry, page and record counts, stop reason and last offset."""
    request_stats = pages.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        (F.count("*") - F.countDistinct("page_offset")).alias("retries"),
    )
    stop_reason = (
        F.when(F.bool_or(F.isnull("records")), "failed_page")
        .when(F.min("records") == 0, "empty_page")
        .otherwise("last_request")
    )
    index = _build_page_index(parse_pages(pages))
    page_stats = index.groupBy("run_id").agg(
        F.count_if(F.col("records") > 0).alias("pages"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        stop_reason.alias("ended_by"),
        F.max("page_offset").alias("last_offset"),
    )
    return request_stats.join(page_stats, "run_id")


def _build_page_index(pages: DataFrame) -> DataFrame:
    """Index the latest response per page, up to and including the page that ends each run.

    ``records_before`` is the cumulative record count of the run's preceding pages.
    """
    latest_pages = materialize(
        pages.withColumn("records", F.array_size("records"))
        .groupBy("run_id", "page_offset")
        .agg(
            F.max("request_id").alias("request_id"),
            F.max_by("http_status", "request_id").alias("http_status"),
            F.max_by("records", "request_id").alias("records"),
        )
    )
    record_count = F.coalesce("records", F.lit(0))
    end_offsets = (
        latest_pages.filter(record_count == 0)
        .groupBy("run_id")
        .agg(F.min("page_offset").alias("end"))
    )
    bounded = _filter_to_end_offset(latest_pages, end_offsets)
    return materialize(
        with_prefix_sum(
            bounded, "records_before", record_count, ["page_offset"], ["run_id"]
        )
    )


def limit_pages_per_run(pages: DataFrame, target: int | None) -> DataFrame:
    """Limit each run to its first ``target`` pages.

    Every contributing page has at least one record, so this is enough for ``target`` records.
    """
    if target is None:
        return pages
    offsets = pages.select("run_id", "page_offset").distinct()
    end_offsets = with_row_number(offsets, "page_no", ["page_offset"], ["run_id"])
    end_offsets = end_offsets.filter(F.col("page_no") == max(target, 1))
    return _filter_to_end_offset(
        pages,
        materialize(end_offsets.select("run_id", F.col("page_offset").alias("end"))),
    )


def _filter_to_end_offset(pages: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Keep pages at or before their run's ``end`` offset. Runs without one keep all pages."""
    joined = lookup(pages, end_offsets, ["run_id"], spread_by="request_id", how="left")
    return joined.filter(F.isnull("end") | (F.col("page_offset") <= F.col("end"))).drop(
        "end"
    )
