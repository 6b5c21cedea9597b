"""The daily statement: bonus rows addressed to the staff who earned them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.text import format_date, first_name, yes_no
from crewtally.operators.attendance import clock_flags
from crewtally.operators.worker_days import WORKER_DAY
from crewtally.policy import DEFAULT_POLICY, Policy

_CONTACT_COLUMNS = ["employee_id", "email", "full_name", "role"]


def has_field_role(policy: Policy) -> Column:
    return F.col("role").isin(*policy.field_roles)


def worker_key() -> Column:
    """The staff records' key for ``worker_id``. Only these exact digits match a record."""
    return F.col("worker_id").cast("string")


def filter_eligible_employees(
    employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Records of field staff who are known not to have left."""
    return employees.filter(has_field_role(policy) & ~F.col("terminated")).drop(
        "terminated"
    )


def daily_statement(
    daily: DataFrame,
    shifts: DataFrame,
    employees: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Daily rows with points, once per eligible staff record, with clock flags and display text.

    ``shifts`` only has to cover the dates of ``daily``. A row with points but no bonus stays.
    """
    clock = clock_flags(shifts, policy).withColumnRenamed("shift_date", "business_date")
    staff = filter_eligible_employees(employees, policy).select(
        "worker_key", *_CONTACT_COLUMNS
    )
    addressed = (
        daily.filter("points > 0")
        .join(clock, WORKER_DAY, "left")
        .join(staff, worker_key() == F.col("worker_key"))
    )
    return addressed.select(
        daily["*"],
        *alias_columns(
            clock_late="coalesce(clock_late, 0)", clock_early="coalesce(clock_early, 0)"
        ),
        *_CONTACT_COLUMNS,
        *alias_columns(
            day_text=format_date("business_date"),
            speeding_text=yes_no("speeding"),
            late_text=yes_no("clock_late"),
            early_text=yes_no("clock_early"),
            first_name=first_name("full_name"),
        ),
    )


def sort_statement(statement: DataFrame) -> DataFrame:
    """Statement rows in the order in which they are presented."""
    return statement.orderBy("business_date", "full_name", "worker_id")
