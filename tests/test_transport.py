"""The live film-service transport: retries, timeouts and statuses, with urlopen replaced in-process."""

from __future__ import annotations

import io
import urllib.error

import pytest

from lakeshape.sources import replies


class FakeResponse(io.BytesIO):
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def scripted_urlopen(outcomes, calls):
    def urlopen(request, timeout):
        calls.append((request.full_url, timeout))
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return FakeResponse(outcome.encode("utf-8"))

    return urlopen


def http_error(code):
    return urllib.error.HTTPError("http://service.invalid/x", code, "error", {}, None)


@pytest.fixture
def transport():
    # Made-up service address for the test; nothing is contacted.
    return replies.HttpTransport({"find": "http://service.invalid/find/{key}"}, timeout=2.5, retries=2, backoff=0)


def test_rate_limits_are_retried_until_success(monkeypatch, transport):
    calls = []
    monkeypatch.setattr(replies.urllib.request, "urlopen", scripted_urlopen([http_error(429), TimeoutError(), '{"ok": 1}'], calls))
    assert transport("find", "tt 1/2") == (200, '{"ok": 1}')
    assert len(calls) == 3
    assert calls[0] == ("http://service.invalid/find/tt%201%2F2", 2.5)


def test_retries_are_bounded(monkeypatch, transport):
    calls = []
    monkeypatch.setattr(replies.urllib.request, "urlopen", scripted_urlopen([http_error(503)] * 5, calls))
    assert transport("find", "tt1") == (503, None)
    assert len(calls) == 3


def test_client_errors_are_not_retried_and_timeouts_report_zero(monkeypatch, transport):
    calls = []
    monkeypatch.setattr(replies.urllib.request, "urlopen", scripted_urlopen([http_error(404)], calls))
    assert transport("find", "tt1") == (404, None)
    assert len(calls) == 1
    calls.clear()
    monkeypatch.setattr(replies.urllib.request, "urlopen", scripted_urlopen([TimeoutError()] * 3, calls))
    assert transport("find", "tt1") == (0, None)
    assert len(calls) == 3
