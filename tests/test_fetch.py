"""Tests for the live response source with HTTP calls stubbed out. Credentials and URLs are fake."""

import json
from dataclasses import replace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException

from tests.building import day, table, to_sorted_tuples
from wattvane.functions.dates import DateWindow
from wattvane.jobs.ingest import count_fetch_failures, ingest
from wattvane.operators.feeds import feed_health
from wattvane.sources.fetch import fetch_payloads
from wattvane.sources.live import PUBLIC_ENDPOINTS, LiveResponseSource, http_get
from wattvane.sources.requests import DAILY, build_feed_requests
from wattvane.sources.sites import read_series_map
from wattvane.sources.tables import scan_table
from wattvane.sources.versioned import VersionedTable

WINDOW = DateWindow(day(1), day(3))
CREDENTIAL = "made-up-key/123"
ENDPOINTS = {
    feed: replace(
        endpoint,
        url=f"https://{feed}.invalid/",
        credential_variable="WATTVANE_TEST_KEY",
    )
    for feed, endpoint in PUBLIC_ENDPOINTS.items()
}


@pytest.fixture
def scripted(monkeypatch):
    """Return a factory for sources that replay the given responses in order and record calls and retry delays."""
    monkeypatch.setenv("WATTVANE_TEST_KEY", CREDENTIAL)

    def make_source(*responses):
        calls, delays = [], []

        def fake_get(url, headers, timeout_s):
            calls.append((url, headers, timeout_s))
            response = responses[len(calls) - 1]
            if isinstance(response, Exception):
                raise response
            return 200, response

        return (
            LiveResponseSource(ENDPOINTS, get=fake_get, sleep=delays.append),
            calls,
            delays,
        )

    return make_source


def test_retries_with_exponential_backoff_until_success(scripted):
    source, calls, delays = scripted(TimeoutError(), "[NaN]", "{}")
    assert [
        attempt[2:6] for attempt in source.call("weather", "A&B", WINDOW, 1000)
    ] == [
        ("no_reply", "TimeoutError", None, None),
        ("bad_body", "the body is not one JSON value", 200, "[NaN]"),
        ("ok", None, 200, "{}"),
    ]
    assert delays == [1, 2]
    url, headers, timeout_s = calls[0]
    assert (headers, timeout_s) == ({"token": CREDENTIAL}, 30)
    query = parse_qs(urlsplit(url).query)
    assert (query["stationid"], query["startdate"], query["offset"]) == (
        ["A&B"],
        ["2025-01-01"],
        ["1001"],
    )


def test_exhausted_retries_do_not_leak_credential(scripted):
    forbidden_error = HTTPError(
        f"https://hourly.invalid/?api_key={CREDENTIAL}", 403, CREDENTIAL, None, None
    )
    source, _, delays = scripted(
        forbidden_error, forbidden_error, forbidden_error, "{}"
    )
    attempts = source.call("hourly", "H", WINDOW, 0)
    assert [attempt[2:6] for attempt in attempts] == [
        ("http_error", "HTTP 403", 403, None)
    ] * 3
    assert delays == [1, 2]


def test_credential_is_redacted_from_response_body(scripted):
    source, calls, _ = scripted(json.dumps({"request": {"api_key": CREDENTIAL}}))
    assert (
        source.call("hourly", "H", WINDOW, 0)[0].payload
        == '{"request": {"api_key": "***"}}'
    )
    assert parse_qs(urlsplit(calls[0][0]).query)["api_key"] == [CREDENTIAL]


def test_missing_credential_skips_request(scripted, monkeypatch):
    source, calls, _ = scripted("{}")
    monkeypatch.delenv("WATTVANE_TEST_KEY")
    (attempt,) = source.call("daily", "R", WINDOW, 0)
    assert (attempt.attempt_no, attempt.payload, calls) == (0, None, [])
    assert "WATTVANE_TEST_KEY" in attempt.reason


def test_http_get_decodes_response_body(tmp_path):
    (tmp_path / "reply.json").write_text('{"é": 1}', encoding="utf-8")
    assert (
        http_get((tmp_path / "reply.json").as_uri(), {"token": CREDENTIAL}, 30)[1]
        == '{"é": 1}'
    )


def make_logging_source(log_path, fail_after=None, **options):
    """Build a stub daily source that logs each request to ``log_path``.

    Region ``big`` reports 10,001 records, and region ``down`` simulates an outage.
    """

    def fake_get(url, headers, timeout_s):
        query = parse_qs(urlsplit(url).query)
        region = query["facets[respondent][]"][0]
        if fail_after is not None and len(log_path.read_text().split()) >= fail_after:
            raise RuntimeError("made to stop")
        with log_path.open("a") as log_file:
            log_file.write(f"{region}@{query['offset'][0]}\n")
        total = "10001" if region == "big" else 5000
        return 200, (
            "" if region == "down" else json.dumps({"response": {"total": total}})
        )

    log_path.touch()
    return LiveResponseSource(
        ENDPOINTS, get=fake_get, sleep=lambda seconds: None, **options
    )


def make_feed_requests(spark, *regions):
    return build_feed_requests(
        table(spark, "sites", "region_code", *[(region,) for region in regions]),
        DAILY,
        WINDOW,
    )


def test_executors_fetch_all_pages_and_rerun_retries_only_failed_pages(spark, tmp_path):
    requests = make_feed_requests(spark, "big", "big", "small", "down", None)
    expected = [
        ("big", 0, 1),
        ("big", 5000, 1),
        ("big", 10000, 1),
        ("down", 0, 3),
        ("small", 0, 1),
    ]
    for log_path in (tmp_path / "first.log", tmp_path / "second.log"):
        outcomes = fetch_payloads(
            requests,
            make_logging_source(log_path),
            VersionedTable(spark, tmp_path / "landed"),
        )
        assert to_sorted_tuples(outcomes, "feed_key page_offset attempt_no") == expected
    assert len((tmp_path / "first.log").read_text().split()) == 7
    assert (tmp_path / "second.log").read_text().split() == ["down@0"] * 3
    health = (
        feed_health(scan_table(spark, tmp_path / "landed"))
        .groupBy()
        .sum("calls", "retries", "bad_bodies", "successes")
    )
    assert to_sorted_tuples(health) == [(10, 4, 6, 4)]


def test_interrupted_fetch_preserves_committed_batches(spark, tmp_path):
    requests = make_feed_requests(spark, *"abcdefgh")
    failing_source = make_logging_source(
        tmp_path / "first.log", fail_after=7, connections=1, pages_per_commit=3
    )
    with pytest.raises(PySparkException, match="made to stop"):
        fetch_payloads(
            requests, failing_source, VersionedTable(spark, tmp_path / "landed")
        )
    landing_table = VersionedTable(spark, tmp_path / "landed")
    committed_count = landing_table.read().count()
    assert (
        fetch_payloads(
            requests, make_logging_source(tmp_path / "second.log"), landing_table
        ).count()
        == 8
    )
    assert 0 < committed_count == 8 - len((tmp_path / "second.log").read_text().split())


def test_live_ingest_paginates_falls_back_and_redacts_credential(spark, tmp_path):
    def fake_get(url, headers, timeout_s):
        feed = urlsplit(url).hostname.partition(".")[0]
        query = parse_qs(urlsplit(url).query)
        reading = {
            "date": "2025-01-02" if "offset" in query else "2025-01-01",
            "datatype": "TMAX",
            "value": 100,
        }
        bodies = {
            "weather": {
                "metadata": {"resultset": {"count": 1001}},
                "results": [reading],
            },
            "daily": {"response": {"total": 0, "data": []}},
            "hourly": {"series": [{"units": "MW", "data": [["2025010100", 7]]}]},
        }
        return 200, json.dumps(bodies[feed] | {"request": [url, headers]})

    sites = table(spark, "sites", "city station_id region_code", ("A", "S", "PJM"))
    result = ingest(
        sites,
        read_series_map(spark),
        LiveResponseSource(ENDPOINTS, get=fake_get),
        tmp_path,
        days=2,
        as_of=day(3),
    )
    assert to_sorted_tuples(result.audit) == [("A", 2, 1, "fallback")]
    assert count_fetch_failures(spark, tmp_path, WINDOW).isEmpty()
    stored_responses = str(scan_table(spark, tmp_path / "feed_responses").collect())
    assert "***" in stored_responses and "made-up-key" not in stored_responses
