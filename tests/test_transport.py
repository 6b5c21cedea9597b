"""Tests for sending a single message with retries. All URLs and tokens are dummy values."""

import io
import urllib.error
import urllib.request

import pytest

from crewtally.plans.transport import (
    Message,
    Outcome,
    Reply,
    http_transport,
    send_with_retries,
)

MESSAGE = Message("key-1", '{"name": "Zoë"}')


def send_with_responses(*responses):
    """Return the outcome and backoff delays when a stub returns or raises each response in turn."""
    delays = []

    def transport(message):
        response = responses[message.attempt - 1]
        if isinstance(response, Exception):
            raise response
        return response

    return send_with_retries(MESSAGE, transport, 3, 2, delays.append), delays


def test_successful_send_is_not_retried():
    assert send_with_responses(Reply(201, "queued")) == (
        Outcome(True, 1, 201, None, 0),
        [],
    )


def test_retries_network_errors_and_unexpected_statuses_with_backoff():
    assert send_with_responses(TimeoutError(), Reply(202), Reply(200)) == (
        Outcome(True, 3, 200, None, 6),
        [2, 4],
    )


def test_failed_send_records_truncated_last_response():
    outcome, _ = send_with_responses(
        Reply(500, "first"), Reply(None), Reply(502, "é" * 300)
    )
    assert outcome == Outcome(False, 3, 502, "é" * 200, 6)


def test_auth_failure_raises_instead_of_marking_message_failed():
    transport = http_transport(
        "https://gateway.example/events", token=lambda: {}["missing"]
    )
    with pytest.raises(PermissionError):
        send_with_retries(MESSAGE, transport, 3, 2, None)


def test_http_transport_sends_token_and_idempotency_key_and_returns_errors(monkeypatch):
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(
            (request.method, request.data, dict(request.header_items()), timeout)
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = http_transport(
        "https://gateway.example/events", token=lambda: "made-up"
    )
    assert transport(MESSAGE) == Reply(429, "slow down")
    headers = {
        "Authorization": "Bearer made-up",
        "Content-type": "application/json",
        "Idempotency-key": "key-1",
    }
    assert captured_requests == [("POST", MESSAGE.body.encode(), headers, 30)]
