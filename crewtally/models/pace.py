"""Estimate each worker's on-site pace, controlling for their mix of service types.

Log visit duration is modelled as a global mean plus a worker effect plus a service type effect,
fitted by ridge regression. Given the type effects, each worker effect has a closed form, so the
linear system to solve has only one unknown per service type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import minutes_between
from crewtally.functions.tickets import is_done
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.scratch import materialize, materialize_as_table

# Convergence tolerance for the solver, relative to the initial residual norm.
_TOLERANCE = 1e-11


def worker_adjusted_pace(services: DataFrame, penalty: float = 10) -> DataFrame:
    """Estimate each worker's on-site time as a multiple of the typical time; above 1 is slower.

    ``raw_factor`` is relative to all visits, and ``pace_factor`` to visits of the same types.
    """
    visit_stats = materialize(
        services.filter(is_done())
        .filter(
            "worker_id IS NOT NULL AND service_type IS NOT NULL AND arrived_at <= completed_at"
        )
        .groupBy("worker_id", "service_type")
        .agg(
            *alias_columns(
                visits="count(*)",
                log_sum=F.sum(F.log1p(minutes_between("arrived_at", "completed_at"))),
            )
        )
    )
    global_mean = visit_stats.selectExpr(
        "coalesce(sum(log_sum) / sum(visits), 0)"
    ).first()[0]
    visit_stats = visit_stats.withColumn(
        "excess", F.col("log_sum") - F.col("visits") * global_mean
    )
    worker_effect = F.expr("sum(excess - visits * effect)") / (
        F.sum("visits") + penalty
    )
    return (
        lookup_join(
            visit_stats, _solve_type_effects(visit_stats, penalty), ["service_type"]
        )
        .groupBy("worker_id")
        .agg(
            *alias_columns(
                tickets="sum(visits)",
                raw_factor="exp(sum(excess) / sum(visits))",
                pace_factor=F.exp(worker_effect),
            )
        )
    )


def _solve_type_effects(visit_stats: DataFrame, penalty: float) -> DataFrame:
    """Solve for type effects by preconditioned conjugate gradient, keeping vectors in DataFrames."""

    def partial_out_workers(df: DataFrame, output_col: str) -> DataFrame:
        """Sum ``value`` per service type after subtracting the fitted worker effects."""
        worker_effect = F.sum("value") / (F.sum("visits") + penalty)
        workers = df.groupBy("worker_id").agg(worker_effect.alias("worker_effect"))
        residual_aggs = alias_columns(
            **{output_col: "sum(value - visits * worker_effect)"}
        )
        return (
            lookup_join(df, workers, ["worker_id"])
            .groupBy("service_type")
            .agg(*residual_aggs)
        )

    def compute_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"coalesce(sum({expr}), 0)").first()[0]

    preconditioner = visit_stats.groupBy("service_type").agg(
        (F.sum("visits") + penalty).alias("scale")
    )
    state = materialize_as_table(
        partial_out_workers(
            visit_stats.withColumn("value", F.col("excess")), "residual"
        )
        .join(preconditioner, "service_type")
        .selectExpr("*", "0D AS effect", "residual / scale AS direction")
    )
    error = compute_sum(state, "residual * residual / scale")
    convergence_threshold = error * _TOLERANCE**2
    while error > convergence_threshold:
        weighted_direction = lookup_join(visit_stats, state, ["service_type"])
        weighted_direction = weighted_direction.selectExpr(
            "*", "visits * direction AS value"
        )
        state = materialize_as_table(
            state.join(
                partial_out_workers(weighted_direction, "image"), "service_type"
            ).withColumn("image", F.col("image") + penalty * F.col("direction"))
        )
        step_size = error / compute_sum(state, "direction * image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        ).drop("image")
        previous_error = error
        error = compute_sum(state, "residual * residual / scale")
        direction = F.expr("residual / scale") + error / previous_error * F.col(
            "direction"
        )
        state = state.withColumn("direction", direction)
    return state.select("service_type", "effect")
