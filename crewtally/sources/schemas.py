"""Schema definitions for the input tables.

All columns are nullable and rows may be duplicated. Timestamps are in local time, and columns
ending in ``_s`` are seconds since midnight.
"""

from pyspark.sql import DataFrame

TICKET_TIMESTAMP_COLUMNS = ("opened_at", "dispatched_at", "arrived_at", "completed_at")

TICKET_SCHEMA = {
    "service_id": "bigint",
    "worker_id": "bigint",
    "branch": "string",
    "vehicle": "string",
    "service_group": "int",
    "service_type": "int",
    "status": "int",
    "swap_done": "int",
    "pickup_done": "int",
    **dict.fromkeys(TICKET_TIMESTAMP_COLUMNS, "timestamp_ntz"),
}

SCHEMAS = {
    # One row per load of a service ticket.
    "services": {**TICKET_SCHEMA, "loaded_at": "timestamp_ntz"},
    # A worker's scheduled shift and clock-in/out times for a date.
    "shifts": {
        "worker_id": "bigint",
        "shift_date": "date",
        "branch": "string",
        "worker_name": "string",
        "vehicle": "string",
        "start_s": "int",
        "end_s": "int",
        "login_s": "int",
        "logout_s": "int",
        "day_type": "string",
        "login_status": "string",
        "logout_status": "string",
    },
    # One row per trip.
    "telemetry": {
        "worker_id": "bigint",
        "started_at": "timestamp_ntz",
        "max_speed_kmh": "double",
    },
    # Staff records. ``worker_key`` is the worker ID as a string; messages go to ``employee_id``.
    "employees": {
        "employee_id": "string",
        "worker_key": "string",
        "full_name": "string",
        "email": "string",
        "role": "string",
        "branch": "string",
        "branch_code": "string",
        "terminated": "boolean",
    },
    "branch_plan": {
        "branch": "string",
        "planned_staff": "int",
        "regional_manager": "string",
    },
    # Shared and training logins, which are not eligible for a bonus.
    "excluded_workers": {"worker_id": "bigint"},
    # One row per lost tool; a negative amount is a refund.
    "tool_losses": {
        "worker_id": "bigint",
        "loss_date": "date",
        "amount": "decimal(18,2)",
    },
    # Licence documents requested from staff; ``status`` is null until one is submitted.
    "submissions": {"employee_id": "string", "branch": "string", "status": "string"},
    # Spot checks for inflated tickets; ``finding`` is null while a review is open.
    "conduct_reviews": {
        "review_id": "bigint",
        "worker_id": "bigint",
        "finding": "string",
    },
    # Change events, each with the full ticket as JSON. ``feed_seq`` is unique.
    "ticket_feed": {
        "feed_seq": "bigint",
        "service_id": "bigint",
        "changed_at": "timestamp_ntz",
        "payload": "string",
    },
    # Simulated gateway responses for dry runs, by recipient and attempt number.
    "gateway_replies": {
        "employee_id": "string",
        "attempt": "int",
        "http_status": "int",
        "body": "string",
    },
}


class SchemaError(ValueError):
    """Raised when an input table's declared column is missing or has the wrong type."""


def get_schema_ddl(name: str) -> str:
    """Return an input table's declared schema as a DDL string."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in SCHEMAS[name].items())


def check_schema(name: str, df: DataFrame) -> None:
    """Raise unless ``df`` matches the schema of table ``name``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in SCHEMAS[name].items()
        if actual_types.get(column) != expected_type
    ]
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
