"""Tests for API pagination, using fake services that need no network access."""

import json
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

import pytest

from platemark.schemas import PAGE_SCHEMA, SERVICE_FIELDS
from platemark.sources.pages import scan_pages
from platemark.sources.service import (
    HttpService,
    fetch_pages,
    http_get,
    replay_requests,
)
from platemark.sources.tables import read_table
from tests.support import NOON, to_multiset, make_df


@dataclass
class FakeBackend:
    """Serve 25 records, writing a marker file per request to track calls from Spark tasks."""

    notes: Path
    broken_at: int = -1
    busy_once_at: int = -1
    short_at: int = -1

    def __call__(self, url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        assert query["$select"].split(",") == list(SERVICE_FIELDS) and query["$order"]
        offset = int(query["$offset"])
        limit = int(query["$limit"])
        is_first_attempt = offset not in self.offsets()
        (self.notes / f"{offset}.{uuid4().hex}").touch()
        if offset == self.broken_at or (
            offset == self.busy_once_at and is_first_attempt
        ):
            return 503, None
        record_ids = range(
            offset, min(25, offset + (2 if offset == self.short_at else limit))
        )
        return 200, json.dumps([{"camis": str(record_id)} for record_id in record_ids])

    def offsets(self):
        return sorted(int(marker.stem) for marker in self.notes.iterdir())


def fetch(spark, backend, target, **options):
    service = HttpService(
        "https://example.invalid/x.json", connections=2, pause=0, get=backend
    )
    runs_df = make_df(spark, "run_id bigint, page_limit int", [(1, 10)])
    records_df = scan_pages(fetch_pages(service, runs_df, target, **options), target)
    return [int(record.camis) for record in records_df.orderBy("record_no").collect()]


def test_requests_only_required_pages_exactly_once(spark, tmp_path):
    backend = FakeBackend(tmp_path)
    assert fetch(spark, backend, 15) == list(range(15))
    assert backend.offsets() == [0, 10]


def test_zero_target_returns_no_records(spark, tmp_path):
    assert fetch(spark, FakeBackend(tmp_path), 0) == []


def test_pagination_stops_when_records_are_exhausted(spark, tmp_path):
    backend = FakeBackend(tmp_path, busy_once_at=10)
    assert fetch(spark, backend, None) == list(range(25))
    assert backend.offsets()[:4] == [0, 10, 10, 20] and len(backend.offsets()) == 6


def test_fetches_additional_pages_after_partial_page(spark, tmp_path):
    assert fetch(spark, FakeBackend(tmp_path, short_at=0), 14, first_wave=1) == [
        0,
        1,
        *range(10, 22),
    ]


def test_failed_page_ends_run_and_is_reported(spark, tmp_path, caplog):
    backend = FakeBackend(tmp_path, broken_at=10)
    assert fetch(spark, backend, 100) == list(range(10))
    assert backend.offsets().count(10) == 4
    (warning,) = [record for record in caplog.records if record.levelname == "WARNING"]
    label, (sample_row,), report_path = warning.args
    assert label == "runs_cut_short" and sample_row["run_id"] == 1
    assert spark.read.json(report_path).select(
        "page_offset", "http_status"
    ).collect() == [(10, 503)]


def test_http_get_returns_body_and_handles_unreachable_url(tmp_path):
    assert http_get("data:,%5B%5D", 1)[1] == "[]"
    assert http_get((tmp_path / "absent").as_uri(), 1) == (None, None)


def logged_requests(spark, *pages):
    return make_df(
        spark,
        PAGE_SCHEMA,
        [(i, 1, *page, NOON, 200, "") for i, page in enumerate(pages)],
    )


@pytest.mark.parametrize(
    "target, records, offsets",
    [
        (None, [0, 1, *range(5, 10), *range(15, 25)], [0, 5, 8, 15]),
        (2, [0, 1], [0]),
        (6, [0, 1, 5, 6, 7, 8], [0, 5, 8, 15]),
    ],
)
def test_replay_preserves_logged_page_sizes_and_offset_gaps(
    spark, tmp_path, target, records, offsets
):
    backend = FakeBackend(tmp_path, short_at=0)
    service = HttpService("https://example.invalid/x.json", connections=2, get=backend)
    log_df = logged_requests(spark, (0, 5), (5, 1), (5, 3), (8, 2), (15, 20))
    replayed_df = scan_pages(replay_requests(service, log_df, target), target).orderBy(
        "record_no"
    )
    assert [int(record.camis) for record in replayed_df.collect()] == records
    assert backend.offsets() == offsets


def test_missing_response_is_treated_as_failed_page(spark, tmp_path, caplog):
    service = HttpService("https://example.invalid/x.json", get=FakeBackend(tmp_path))
    log_df = logged_requests(spark, (0, 5), (5, 5), (10, 5))
    pages_df = replay_requests(
        lambda requests: service(requests.filter("page_offset <> 5")), log_df
    )
    assert scan_pages(pages_df).count() == 5 and "runs_cut_short" in caplog.text


@pytest.mark.parametrize("target", [None, 100])
def test_replay_reproduces_logged_records(spark, medium_dir, target):
    log_df = read_table(spark, medium_dir, "api_pages")
    latest_ids = log_df.groupBy("run_id", "page_offset").max("request_id")
    latest_pages = log_df.join(
        latest_ids.selectExpr("`max(request_id)` AS request_id"), "request_id"
    )

    def get_logged_responses(requests):
        return latest_pages.join(requests, ["run_id", "page_offset"], "left_semi")

    replayed_df = scan_pages(
        replay_requests(get_logged_responses, log_df, target), target
    )
    assert to_multiset(replayed_df) == to_multiset(scan_pages(log_df, target))


def test_rejects_page_with_trailing_text_after_json_array(spark):
    bodies = [
        '[{"camis":"1"}]',
        '[{"camis":"1"}],[]] junk',
        '[{"camis":"1"}],[{"camis":"2"}]]',
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(i, i, 0, 9, NOON, 200, body) for i, body in enumerate(bodies)],
    )
    assert [record.run_id for record in scan_pages(pages_df).collect()] == [0]
