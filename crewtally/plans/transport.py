"""Executor-side message delivery with retries.

This module imports only the standard library and is serialised with the task, so the package does
not need to be installed on executors.
"""

import json
import urllib.error
import urllib.request
from collections.abc import Callable
from typing import NamedTuple

ACCEPTED_STATUSES = (200, 201)
ERROR_EXCERPT_CHARS = 200


class Message(NamedTuple):
    """A single delivery attempt for an event.

    ``key`` is an idempotency key, stable across attempts and runs, so the gateway can deduplicate
    messages resent by a retried task. ``route`` is the recipient's gateway route table entry.
    """

    key: str
    body: str
    route: str | None = None
    attempt: int = 1


class Reply(NamedTuple):
    """The gateway's response. A ``status`` of None indicates a network error."""

    status: int | None
    body: str | None = None


class Outcome(NamedTuple):
    ok: bool
    attempts: int
    last_status: int | None
    last_error: str | None
    wait_s: int


Transport = Callable[[Message], Reply]


def send_with_retries(
    message: Message,
    transport: Transport,
    max_attempts: int,
    backoff_s: int,
    pause: Callable[[int], None] | None,
) -> Outcome:
    """Attempt delivery up to ``max_attempts`` times, with linear backoff in ``backoff_s`` steps."""
    total_wait_s = 0
    for attempt in range(1, max_attempts + 1):
        delay_s = backoff_s * (attempt - 1)
        if delay_s and pause:
            pause(delay_s)
        total_wait_s += delay_s
        reply = _try_send(transport, message._replace(attempt=attempt))
        if reply.status in ACCEPTED_STATUSES:
            return Outcome(True, attempt, reply.status, None, total_wait_s)
    excerpt = None if reply.body is None else reply.body[:ERROR_EXCERPT_CHARS]
    return Outcome(False, max_attempts, reply.status, excerpt, total_wait_s)


def _try_send(transport: Transport, message: Message) -> Reply:
    try:
        return transport(message)
    except PermissionError:
        # Fail fast on authentication errors, or every event would be marked permanently failed.
        raise
    except Exception as error:
        return Reply(None, f"{type(error).__name__}: {error}")


def http_transport(
    url: str, token: Callable[[], str], timeout_s: float = 30
) -> Transport:
    """Build a transport that POSTs each message to ``url``.

    ``token`` returns the bearer token and may cache or refresh it.
    """

    def post(message: Message) -> Reply:
        try:
            bearer_token = token()
        except Exception as error:
            raise PermissionError("no token for the gateway") from error
        headers = {"Content-Type": "application/json", "Idempotency-Key": message.key}
        request = urllib.request.Request(
            url, message.body.encode(), headers, method="POST"
        )
        request.add_unredirected_header("Authorization", f"Bearer {bearer_token}")
        try:
            response = urllib.request.urlopen(request, timeout=timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Reply(response.status, response.read().decode(errors="replace"))

    return post


def scripted_transport(message: Message) -> Reply:
    """Return a stub reply from ``message.route``, a JSON object keyed by attempt number."""
    reply = json.loads(message.route or "{}").get(str(message.attempt), {})
    return Reply(reply.get("http_status"), reply.get("body"))
