"""Submission and review metrics for staff licence documents, per branch and company-wide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import alias_columns

OTHER_STATUS = "other"


def compute_submission_rate(submissions: DataFrame) -> DataFrame:
    """Compute the share of documents sent. Each row is a request; a non-null status means sent."""
    per_branch = submissions.groupBy("branch").agg(
        *alias_columns(sent="count(status)", not_sent="count_if(status IS NULL)")
    )
    return _with_company_total(per_branch, [], ["sent", "not_sent"]).withColumn(
        "sent_share", F.expr("try_divide(sent, sent + not_sent)")
    )


def compute_status_breakdown(submissions: DataFrame) -> DataFrame:
    """Count sent documents by review status, with shares and offsets for a stacked chart."""
    status = F.col("status")
    normalised_status = F.when(status.isin(*codes.REVIEW_STATUSES), status).otherwise(
        OTHER_STATUS
    )
    per_branch = (
        submissions.filter(status.isNotNull())
        .groupBy("branch", normalised_status.alias("status"))
        .agg(*alias_columns(documents="count(*)"))
    )
    window = Window.partitionBy("scope", "branch")
    status_order = F.array_position(
        F.lit([*codes.REVIEW_STATUSES, OTHER_STATUS]), status
    )
    total = F.sum("documents").over(window)
    preceding_total = F.sum("documents").over(window.orderBy(status_order)) - F.col(
        "documents"
    )
    return _with_company_total(per_branch, ["status"], ["documents"]).withColumns(
        {"share": F.col("documents") / total, "share_before": preceding_total / total}
    )


def _with_company_total(
    per_branch: DataFrame, by: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Union the branch rows (``scope`` 'branch') with company totals (``scope`` 'all').

    Unlike a rollup, this returns an ungrouped total even when the input is empty.
    """
    total = per_branch.groupBy(*by).agg(
        *alias_columns(**{name: f"coalesce(sum({name}), 0)" for name in count_columns})
    )
    return per_branch.selectExpr("'branch' AS scope", "*").unionByName(
        total.selectExpr("'all' AS scope", "*"), allowMissingColumns=True
    )
