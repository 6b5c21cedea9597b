"""Input row builders for tests. All names, IDs and addresses are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crewtally.sources.schemas import SCHEMAS, TICKET_TIMESTAMP_COLUMNS

HOUR = 3600
STAFFING_PLAN = [{"branch": "North", "planned_staff": 4}]

# These tables have unique, non-null keys, so no duplicates or nulls are injected into them.
_KEYED_TABLES = ("excluded_workers", "ticket_feed", "gateway_replies")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def aug(day: int) -> date:
    return date(2025, 8, day)


def at(day: int, time: str) -> datetime:
    """Return a naive datetime for the given day and time in August 2025."""
    return datetime.fromisoformat(f"{aug(day)} {time}")


def ticket(service_id: int | None, day: int = 20, **changes) -> dict:
    """Build a support ticket that worker 1 completed by motorcycle in one hour."""
    return {
        "service_id": service_id,
        "worker_id": 1,
        "branch": "North",
        "vehicle": "MOTO",
        "service_group": 1,
        "service_type": 1,
        "status": 3,
        "swap_done": 0,
        "pickup_done": 0,
        "opened_at": at(day, "11:00"),
        "dispatched_at": at(day, "11:10"),
        "arrived_at": at(day, "11:30"),
        "completed_at": at(day, "12:00"),
        "loaded_at": at(day, "13:00"),
        **changes,
    }


def tickets(count: int, day: int = 20, first_id: int = 0, **changes) -> list[dict]:
    """Build distinct tickets for one day. Five motorcycle tickets earn 40, plus 15 per extra ticket."""
    return [ticket(100 * day + first_id + i, day, **changes) for i in range(count)]


def shift(day: int = 20, **changes) -> dict:
    """Build a day shift for worker 1 with on-time login and logout."""
    return {
        "worker_id": 1,
        "shift_date": aug(day),
        "branch": "North",
        "worker_name": "ANA-MARIA DA SILVA",
        "vehicle": "MOTO",
        "start_s": 8 * HOUR,
        "end_s": 17 * HOUR,
        "login_s": 8 * HOUR,
        "logout_s": 17 * HOUR,
        "day_type": "Trabalho",
        "login_status": "Normal",
        "logout_status": "Normal",
        **changes,
    }


def night_shift(day: int = 20, **changes) -> dict:
    return shift(day, start_s=22 * HOUR, end_s=6 * HOUR, **changes)


def trip(
    started_at: datetime | None, speed: float | None, worker_id: int | None = 1
) -> dict:
    return {"worker_id": worker_id, "started_at": started_at, "max_speed_kmh": speed}


def employee(employee_id: str | None = "E1", **changes) -> dict:
    """Build an active field employee record for worker 1."""
    return {
        "employee_id": employee_id,
        "worker_key": "1",
        "full_name": "Ana Silva",
        "role": "Auxiliar de rua",
        "terminated": False,
        **changes,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for name in SCHEMAS:
        table_dir = output_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(list(table_dir.iterdir()))
            pq.write_table(
                make_arrow_table(name, tables.get(name, ())),
                table_dir / f"{file_index}.parquet",
            )
    return str(output_dir)


def read_rows(input_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(input_dir, f"{name}.parquet")).to_pylist()


def copy_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the tables, injecting duplicates, nulls and other edge cases the jobs must handle."""
    rng = random.Random(7)
    tables = {name: read_rows(source, name) for name in SCHEMAS}

    def sample_rows(name: str, fraction: float) -> list[dict]:
        return rng.sample(tables[name], math.ceil(len(tables[name]) * fraction))

    for row in sample_rows("services", 0.03):
        offset = timedelta(hours=rng.choice([-20, -9, 3, 9, 20]))
        timestamp_columns = rng.sample(TICKET_TIMESTAMP_COLUMNS, rng.randint(1, 4))
        tables["services"].append(
            {**row, **{c: row[c] + offset for c in timestamp_columns if row[c]}}
        )
    for row in sample_rows("shifts", 0.03):
        tables["shifts"].append(
            {**row, "start_s": row["end_s"], "end_s": row["start_s"]}
        )
    for row in sample_rows("telemetry", 0.05):
        speed = rng.choice([math.nan, 90.0, 95.9, 96.0, 96.0, 110.0, None])
        tables["telemetry"].append({**row, "max_speed_kmh": speed})

    for name in [name for name in SCHEMAS if name not in _KEYED_TABLES]:
        tables[name] += [dict(row) for row in sample_rows(name, 0.05)]
        for row in sample_rows(name, 0.15):
            row[rng.choice([column for column in row if column != "loaded_at"])] = None
        rng.shuffle(tables[name])
    tables["telemetry"] += [
        {**row, "max_speed_kmh": 999.0} for row in sample_rows("telemetry", 0.003)
    ]
    write_tables(target, **tables)
