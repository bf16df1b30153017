"""Fetch paginated API responses in parallel on the executors.

A service is a callable that takes a DataFrame of requests (``run_id``, ``page_offset``,
``page_limit``) and adds ``fetched_at``, ``http_status`` and ``body``. Requests missing from its
output count as failed pages. Responses are parsed and materialized on arrival, ready for
``scan_pages``, so losing an executor never causes a downstream step to refetch them.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from platemark.operators.joins import lookup
from platemark.operators.merging import union_all
from platemark.operators.numbering import with_prefix_sum
from platemark.schemas import SERVICE_FIELDS
from platemark.sources.pages import parse_pages
from platemark.workspace import materialize

Service = Callable[[DataFrame], DataFrame]
Response = tuple[int | None, str | None]

_RESPONSE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "page_offset": pa.int64(),
        "page_limit": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_PAGE_KEY = ["run_id", "page_offset"]
_MAX_PAGES_PER_ROUND = 2**20


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request and return its status and body.

    The body is None for an HTTP error. Both are None if no complete response was received.
    """
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live API, which paginates with ``$limit`` and ``$offset``.

    ``order`` must be stable for pages fetched in parallel to be consistent. Concurrency is capped
    at ``connections`` requests. Timeouts, rate limits and server errors are retried with
    exponential backoff.
    """

    url: str
    order: str = ":id"
    connections: int = 8
    timeout: float = 60.0
    attempts: int = 4
    pause: float = 1.0
    get: Callable[[str, float], Response] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.repartition(self.connections, "run_id", "page_offset")
        sorted_requests = partitioned.sortWithinPartitions("run_id", "page_offset")
        return sorted_requests.mapInArrow(
            self._answer, from_arrow_schema(_RESPONSE_SCHEMA, True)
        )

    def page_url(self, offset: int, limit: int) -> str:
        """Build the URL for one page, selecting only ``SERVICE_FIELDS``."""
        query = {
            "$select": ",".join(SERVICE_FIELDS),
            "$order": self.order,
            "$limit": limit,
            "$offset": offset,
        }
        return f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(query)}"

    def _fetch(self, url: str) -> Response:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            status, body = self.get(url, self.timeout)
            if status is not None and status != 429 and status < 500:
                break
        return status, body

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch one partition's pages, skipping the rest of a run after an empty or failed page."""
        finished_run_id = None
        for request in (row for batch in batches for row in batch.to_pylist()):
            if request["run_id"] == finished_run_id:
                continue
            now = datetime.now(UTC).replace(tzinfo=None)
            status, body = self._fetch(
                self.page_url(request["page_offset"], request["page_limit"])
            )
            if status != 200 or body.strip() == "[]":
                finished_run_id = request["run_id"]
            response = request | {
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)


def fetch_pages(
    service: Service, runs: DataFrame, target: int | None = None, first_wave: int = 4096
) -> DataFrame:
    """Fetch and return the pages for each run (``run_id``, ``page_limit``).

    A run stops at ``target`` records or at an empty or failed page. The page count is not known in
    advance, so requests are sent in growing rounds, starting with up to ``first_wave`` per run.
    """
    page_limit = F.greatest("page_limit", F.lit(1)).alias("page_limit")
    progress = runs.select(
        "run_id", page_limit, F.lit(0).alias("page"), F.lit(0).alias("held")
    )
    rounds, round_size = [], first_wave
    while not (rounds and progress.isEmpty()):
        num_pages = F.lit(round_size)
        if target is not None:
            remaining_pages = F.ceil((target - F.col("held")) / F.col("page_limit"))
            num_pages = F.greatest(F.least(num_pages, remaining_pages), F.lit(1))
        page_ranges = progress.withColumn(
            "next_page", F.col("page").cast("bigint") + num_pages
        )
        rounds.append(_fetch_responses(service, _build_requests(page_ranges)))
        active_runs = _get_active_runs(page_ranges, rounds[-1], target)
        progress = active_runs.select(
            "run_id", "page_limit", F.col("next_page").alias("page"), "held"
        )
        round_size = min(round_size * 8, _MAX_PAGES_PER_ROUND)
    return union_all(rounds)


def replay_requests(
    service: Service, page_log: DataFrame, target: int | None = None
) -> DataFrame:
    """Refetch each distinct page in a page log, using its original offset and latest limit.

    Without a ``target``, all pages are fetched in one round. Otherwise, the first round requests
    just enough records, and each later round doubles the range to compensate for short pages.
    """
    latest_limit = F.max_by("page_limit", "request_id").alias("page_limit")
    requests = materialize(page_log.groupBy(*_PAGE_KEY).agg(latest_limit))
    if target is None:
        return _fetch_responses(service, requests)

    page_size = F.greatest("page_limit", F.lit(1))
    requests = materialize(
        with_prefix_sum(requests, "before", page_size, ["page_offset"], ["run_id"])
    )
    progress = materialize(requests.select("run_id", F.lit(0).alias("held")).distinct())
    rounds, start, end = [], 0, max(target, 1)
    while not (rounds and progress.isEmpty()):
        pending = requests.where(F.col("before").between(start, end - 1))
        pending = lookup(
            pending, progress, ["run_id"], spread_by="page_offset", how="left_semi"
        )
        rounds.append(_fetch_responses(service, pending.drop("before")))
        progress = _get_active_runs(progress, rounds[-1], target)
        start = end
        end = 2 * end
    return union_all(rounds)


def _fetch_responses(service: Service, requests: DataFrame) -> DataFrame:
    """Fetch, parse and materialize responses, adding a failed page for each missing response."""
    request_id = {"request_id": F.col("page_offset")}
    responses = materialize(parse_pages(service(requests).withColumns(request_id)))
    missing = materialize(
        requests.join(responses, _PAGE_KEY, "left_anti").withColumns(request_id)
    )
    return responses.unionByName(missing, allowMissingColumns=True)


def _build_requests(page_ranges: DataFrame) -> DataFrame:
    pages = page_ranges.withColumn(
        "page", F.explode(F.sequence("page", F.col("next_page") - 1))
    )
    offset = F.col("page") * F.col("page_limit")
    return pages.select("run_id", offset.alias("page_offset"), "page_limit")


def _get_active_runs(
    runs: DataFrame, responses: DataFrame, target: int | None
) -> DataFrame:
    """Return the runs still active after a round, with their new records counted in ``held``."""
    record_count = F.coalesce(F.array_size("records"), F.lit(0))
    round_stats = responses.groupBy("run_id").agg(
        F.sum(record_count).alias("gained"), F.min(record_count).alias("smallest_page")
    )
    active_runs = (
        runs.join(round_stats.where(F.col("smallest_page") > 0), "run_id")
        .withColumn("held", F.col("held") + F.col("gained"))
        .select(*runs.columns)
    )
    return materialize(
        active_runs if target is None else active_runs.where(F.col("held") < target)
    )
