"""Synthetic low-cardinality tables with frequent ties and key collisions.

IDs repeat across workers and days, times fall on threshold boundaries, workers have multiple
roster rows per date, and any value may be null.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from crewtally.sources.schemas import TICKET_SCHEMA
from tests import samples
from tests.samples import HOUR, at, aug, write_tables

WORKERS = [-3, 0, *range(1, 12), 2**62]
BRANCHES = ["North", "NORTH ", "", 'Sul <&> "é"', "\U0001f697", "Ａ"]
NAMES = ["ANA-É J.SILVA", "ana-é j.silva", " o'x  y-", ""]
STAFF = [f"E{number}" for number in range(24)]
DAYS = [
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 7, 31),
    aug(1),
    *map(aug, range(14, 24)),
]
SECONDS = [
    0,
    6 * HOUR,
    8 * HOUR,
    10 * HOUR - 1,
    10 * HOUR,
    17 * HOUR,
    22 * HOUR,
    24 * HOUR - 1,
]
MINUTES = [-5.5, 0, 0, 0.99, 10, 10, 10, 10, 10, 29.99, 30, 30, 120]
SPEEDS = [math.nan, math.inf, -1.0, 90.0, 95.99, 96.0, 96.0, 119.9, *[50.0] * 30]


def write_dense_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def pick_or_null(*values):
        return None if rng.random() < 0.04 else rng.choice(values)

    def make_timestamp() -> datetime:
        midnight = datetime.combine(rng.choice(DAYS), time())
        return midnight + timedelta(seconds=rng.choice(SECONDS))

    def make_ticket() -> dict:
        timestamps = [make_timestamp()]
        for _ in range(3):
            timestamps.append(timestamps[-1] + timedelta(minutes=rng.choice(MINUTES)))
        return {
            "service_id": pick_or_null(-(2**63), *range(-2, 300)),
            "worker_id": pick_or_null(*WORKERS, *[1] * 6),
            "branch": pick_or_null(*BRANCHES),
            "vehicle": pick_or_null("CARRO", "Carro", *["MOTO"] * 12),
            "service_group": pick_or_null(1, 1, 2, 3),
            "service_type": pick_or_null(1, 1, 5, 53, 85),
            "status": pick_or_null(2, 3, 3, 3, 4, 5),
            "swap_done": pick_or_null(1, 2, *[0] * 6),
            "pickup_done": pick_or_null(1, *[0] * 8),
            "opened_at": pick_or_null(timestamps[0]),
            "dispatched_at": pick_or_null(timestamps[1]),
            "arrived_at": pick_or_null(timestamps[2]),
            "completed_at": pick_or_null(make_timestamp(), *[timestamps[3]] * 20),
            "loaded_at": timestamps[0] + timedelta(days=rng.choice([0, 0, 1, 2, 9])),
        }

    def make_shift() -> dict:
        start = rng.choice(SECONDS)
        end = rng.choice(SECONDS)
        return {
            "worker_id": pick_or_null(*WORKERS, *[1] * 6),
            "shift_date": pick_or_null(*DAYS),
            "branch": pick_or_null(*BRANCHES),
            "worker_name": pick_or_null(*NAMES),
            "start_s": pick_or_null(start),
            "end_s": pick_or_null(end),
            "login_s": pick_or_null(start, start + 959, start + 960),
            "logout_s": pick_or_null(end, end - 959, end - 960),
            "day_type": pick_or_null("Folga", *["Trabalho"] * 4),
            "login_status": pick_or_null(
                "Falta", "FALTA", *["Atrasado"] * 4, *["Normal"] * 20
            ),
            "logout_status": pick_or_null("Antecipado", *["Normal"] * 8),
        }

    def make_trip() -> dict:
        started_at = make_timestamp() + timedelta(minutes=rng.choice(MINUTES))
        return {
            "worker_id": pick_or_null(*WORKERS),
            "started_at": pick_or_null(started_at),
            "max_speed_kmh": pick_or_null(*SPEEDS),
        }

    def make_employee() -> dict:
        return {
            "employee_id": pick_or_null(*STAFF),
            "worker_key": pick_or_null(*map(str, WORKERS), "", " ", "01", "2.0", "3 "),
            "full_name": pick_or_null("Ana Silva", " Ana", "<b>{branch}", "Élia", ""),
            "email": pick_or_null(" É@x.example", "é@X.example ", "1", *[" "] * 12),
            "role": pick_or_null(
                "Auxiliar de rua", "Agente de Suporte de Rua", "auxiliar de rua"
            ),
            "terminated": pick_or_null(True, False, False, False),
        }

    def make_feed_message(feed_seq: int) -> dict:
        fields = {
            name: value
            for name, value in make_ticket().items()
            if name in TICKET_SCHEMA
        }
        payload = json.dumps(fields, default=str)
        return {
            "feed_seq": feed_seq,
            "service_id": pick_or_null(*range(280, 330)),
            "changed_at": make_timestamp(),
            "payload": pick_or_null(payload[:-1], *[payload] * 9),
        }

    def make_rows_with_duplicates(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    write_tables(
        output_dir,
        services=make_rows_with_duplicates(make_ticket, 2500),
        shifts=make_rows_with_duplicates(make_shift, 400),
        telemetry=make_rows_with_duplicates(make_trip, 600),
        employees=make_rows_with_duplicates(make_employee, 45),
        branch_plan=[
            {
                "branch": branch,
                "planned_staff": pick_or_null(3, 4),
                "regional_manager": pick_or_null("M", "Zorvan"),
            }
            for branch in [None, *BRANCHES[::2], BRANCHES[3]] * 5
        ],
        excluded_workers=[{"worker_id": 11}],
        tool_losses=[
            {
                "worker_id": pick_or_null(*WORKERS),
                "loss_date": pick_or_null(*DAYS),
                "amount": pick_or_null(
                    *map(Decimal, ["-20.01", "0.10", "33.33", "9999"])
                ),
            }
            for _ in range(60)
        ],
        submissions=[
            {
                "employee_id": pick_or_null(*STAFF),
                "branch": pick_or_null(*BRANCHES),
                "status": pick_or_null(
                    "pending", "approved", "rejected", "Approved", "", None
                ),
            }
            for _ in range(40)
        ],
        ticket_feed=[make_feed_message(feed_seq) for feed_seq in range(300)],
        gateway_replies=[
            {
                "employee_id": recipient,
                "attempt": attempt,
                "http_status": pick_or_null(200, 201, 202, 500, 502, None),
                "body": pick_or_null("", "\U0001f697" * 201),
            }
            for recipient in STAFF
            for attempt in rng.sample(range(5), 4)
        ],
    )
    return write_tables(output_dir, **_make_compliant_branch())


def _make_compliant_branch() -> dict[str, list[dict]]:
    """Build one day of data where a branch meets its goals and retains a bonus after deductions.

    Includes a late-arriving final ticket for one worker and an impossible speed for another.
    """
    workers = [
        {"worker_id": worker_id, "branch": "Orderly"} for worker_id in range(100, 104)
    ]
    services = [
        samples.ticket(
            worker["worker_id"] * 10 + n, 15, service_group=1 + n % 2, **worker
        )
        for worker in workers
        for n in range(6)
    ]
    services[-1]["loaded_at"] = at(17, "00:00")
    return {
        "services": services,
        "shifts": [samples.shift(15, **worker) for worker in workers],
        "telemetry": [
            samples.trip(at(15, "11:20"), 250.0 + n, 100 + n) for n in range(2)
        ],
        "branch_plan": [{"branch": "Orderly", "planned_staff": 4}],
    }
