"""Source data maintenance queries: data quality, the change feed and staff documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.analytics import repairs
from crewtally.operators import documents, quality
from crewtally.periods import Fortnight
from crewtally.plans.branch_history import BranchHistory
from crewtally.plans.ticket_feed import FeedArchive, TicketStore, iter_feed_batches
from crewtally.queries.common import open_sources, resolve_output_folder
from crewtally.queries.defaults import REPORT_DATE


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source schemas and count the data quality issues that affect pay."""
    sources = open_sources(spark, data_dir)
    return quality.source_quality_report(
        sources.services,
        sources.shifts,
        sources.telemetry,
        sources.employees,
        sources.branch_plan,
    )


def staff_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for active staff records whose key is a misspelt rostered worker ID."""
    sources = open_sources(spark, data_dir)
    return repairs.staff_key_repairs(sources.employees, sources.shifts)


def branch_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt branch names on tickets to the planned branch whose metrics omit them."""
    sources = open_sources(spark, data_dir)
    return repairs.branch_name_repairs(sources.services, sources.branch_plan)


def ticket_feed_ingest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Ingest raw ticket messages as typed rows, and quarantine invalid messages."""
    archive = FeedArchive(spark, resolve_output_folder(spark, warehouse))
    archive.ingest(open_sources(spark, data_dir).ticket_feed)
    return archive.read()


def ticket_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = 2,
    warehouse: str | None = None
) -> DataFrame:
    """Load the tickets, then upsert corrections and new tickets from the feed in batches."""
    sources = open_sources(spark, data_dir)
    store = TicketStore(spark, resolve_output_folder(spark, warehouse))
    store.load(sources.services)
    for batch in iter_feed_batches(sources.ticket_feed, batches):
        store.apply(batch)
    return store.read()


def worker_branch_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load each worker's branch history before this fortnight, then merge the remaining shifts."""
    shifts = open_sources(spark, data_dir).shifts
    history = BranchHistory(spark, resolve_output_folder(spark, warehouse))
    in_closed_period = F.col("shift_date") < Fortnight.of(REPORT_DATE).first
    history.merge(shifts.filter(in_closed_period))
    history.merge(shifts.filter(~in_closed_period))
    return history.read()


def submission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submission rate of requested staff documents, per branch and overall."""
    return documents.compute_submission_rate(open_sources(spark, data_dir).submissions)


def submission_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down submitted documents by review status, per branch and overall."""
    return documents.compute_status_breakdown(open_sources(spark, data_dir).submissions)
