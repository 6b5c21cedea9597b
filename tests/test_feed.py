"""Tests for parsing and merging the change feed. The malformed payloads are synthetic."""

import json
import random

import pytest

from crewtally.operators.feed import parse_messages
from crewtally.plans.ticket_feed import FeedArchive, TicketStore, iter_feed_batches
from tests.comparison import collect_sorted_tuples
from tests.samples import at, ticket

VALID_PAYLOAD = '{"opened_at": "2025-08-20 11:00:00"}'
MIDNIGHT = at(20, "00:00")


def message(feed_seq, payload=VALID_PAYLOAD, service_id=1, changed="12:00"):
    return {
        "feed_seq": feed_seq,
        "service_id": service_id,
        "changed_at": at(21, changed),
        "payload": payload,
    }


def make_payload(**fields):
    return json.dumps({**json.loads(VALID_PAYLOAD), **fields})


@pytest.fixture(scope="module")
def parse(table):
    def parse_column(column, payloads):
        feed = table(
            "ticket_feed", *(message(n, payload) for n, payload in enumerate(payloads))
        )
        return [
            row[column] for row in parse_messages(feed).orderBy("feed_seq").collect()
        ]

    return parse_column


def test_payload_must_be_a_single_complete_json_object(parse):
    malformed = [
        None,
        "",
        "no data",
        "null",
        "7",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
    ]
    malformed += [
        VALID_PAYLOAD + suffix
        for suffix in (" x", VALID_PAYLOAD, f",{VALID_PAYLOAD}", "]}", ',{"_end":0}]}')
    ]
    malformed += [make_payload(status=float("nan"))]
    assert parse("reject_reason", malformed) == ["bad_json"] * len(malformed)
    valid = [f" {VALID_PAYLOAD}\n", make_payload(note={"nested": ["]", "x" * 50_000]})]
    assert parse("reject_reason", [*valid, "{}"]) == [None, None, "bad_date"]


def test_validation_matches_strict_json_parser_on_fuzzed_payloads(parse):
    rng = random.Random(6)
    base_payload = make_payload(
        status=-3, swap_done=1.5, branch='é"\\', note=[{"a": None}, True]
    )
    noise = [*'{}[]",:\\ \t\n\x00\ufeff0-.e/', "", "", "null", '"_end":"x",']

    def mutate_payload() -> str:
        text = base_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([0, 1, len(text), rng.randrange(len(text))])
            text = text[:pos] + rng.choice(noise) + text[pos + rng.randrange(2) :]
        return text

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = [mutate_payload() for _ in range(5000)]
    results = zip(payloads, parse("reject_reason", payloads), strict=True)
    assert [
        text
        for text, reason in results
        if (reason != "bad_json") != is_json_object(text)
    ] == []


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "status",
            [
                (3, 3),
                ("03", 3),
                (-3, -3),
                ("-3", None),
                (3.5, None),
                ("3.0", None),
                (" 3", None),
            ]
            + [
                (2**31, None),
                (-(2**31) - 1, None),
                (True, None),
                ("n/d", None),
                ([3], None),
            ],
        ),
        ("worker_id", [(2**40, 2**40), (str(2**63), None)]),
        (
            "swap_done",
            [
                (1, 1),
                ("1.0", 1),
                (1.9, 1),
                ("-2.5", -2),
                ("1e1", 10),
                (True, 0),
                ("sim", 0),
            ]
            + [("", 0), (None, 0), ("NaN", 0), ("1d", 0), (1e30, 0)],
        ),
        (
            "completed_at",
            [
                ("2025-08-21T01:02:03.456-03:00", at(21, "01:02:03.456")),
                ("2025-08-21 01:02:03", at(21, "01:02:03")),
                ("2025-08-21", at(21, "00:00")),
                (None, None),
                *(
                    (text, MIDNIGHT)
                    for text in ("", "01:02:03", "21/08/2025", "2025-02-30")
                ),
                *(
                    (f"2025-08-21 {time}", MIDNIGHT)
                    for time in ("24:00:00", "01:02", "01:02:03Z")
                ),
            ],
        ),
        ("arrived_at", [(None, MIDNIGHT), (17, MIDNIGHT)]),
        ("branch", [(' São "José" ', ' São "José" '), (None, None)]),
    ],
)
def test_fields_are_coerced(parse, field, cases):
    payloads = [make_payload(**{field: raw_value}) for raw_value, _ in cases]
    assert parse(field, payloads) == [expected for _, expected in cases]


def test_reingestion_appends_only_new_messages(spark, table, warehouse):
    first_batch = [message(1), message(2, "cut off", service_id=None)]
    archive = FeedArchive(spark, warehouse)
    archive.ingest(table("ticket_feed", *first_batch))
    archive.ingest(table("ticket_feed", *first_batch, message(3), message(4, "{")))
    assert collect_sorted_tuples(archive.changes.read(), "feed_seq") == [(1,), (3,)]
    assert collect_sorted_tuples(
        archive.quarantine.read(), "feed_seq", "reject_reason", "payload"
    ) == [
        (2, "no_id", "cut off"),
        (4, "bad_json", "{"),
    ]


def test_upsert_ignores_stale_and_replayed_changes(spark, table, warehouse):
    redated_payload = make_payload(status=5, opened_at="2025-08-03")
    newer = [
        message(2, redated_payload),
        message(1, make_payload(status=4)),
        message(9, "{", changed="23:00"),
    ]
    older = [
        message(7, make_payload(status=1), changed="09:00"),
        message(8, service_id=3),
    ]
    store = TicketStore(spark, warehouse)
    store.load(
        table(
            "services", *[ticket(1, day=1), ticket(2), ticket(None, opened_at=None)] * 2
        )
    )
    for batch in (newer, older, newer):
        store.apply(table("ticket_feed", *batch))
    assert collect_sorted_tuples(store.read(), "service_id", "status", "feed_seq") == [
        (1, 5, 2),
        *[(2, 3, None)] * 2,
        (3, None, 8),
        *[(None, 3, None)] * 2,
    ]


def test_batches_include_each_message_exactly_once(table):
    feed = table("ticket_feed", *(message(feed_seq) for feed_seq in (-4, 0, 1, 2, 5)))
    batches = [
        sorted(row.feed_seq for row in batch.collect())
        for batch in iter_feed_batches(feed, 3)
    ]
    assert batches == [[-4], [0, 1, 2], [5]]
    assert list(iter_feed_batches(table("ticket_feed"), 3)) == []
