"""Segment workers by ticket activity to assess whether one target per vehicle suits them all."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewtally import codes
from crewtally.functions.columns import alias_columns
from crewtally.functions.dates import date_of
from crewtally.functions.pay import is_car
from crewtally.functions.tickets import is_countable
from crewtally.operators.tickets import exclude_workers
from crewtally.sources.scratch import materialize


def build_worker_profiles(
    services: DataFrame, excluded_workers: DataFrame
) -> DataFrame:
    """Compute each worker's countable tickets per active day and four ticket category shares."""
    conditions = {
        "car_share": is_car(),
        "recovery_share": F.col("service_group") == codes.RECOVERY,
        "cancel_share": F.col("status") == codes.CANCELLED,
        "swap_share": F.col("swap_done") == 1,
    }
    tickets = services.filter(is_countable() & F.col("opened_at").isNotNull())
    return (
        exclude_workers(tickets, excluded_workers)
        .groupBy("worker_id", date_of("opened_at"))
        .agg(
            *alias_columns(
                tickets="count(*)",
                **{name: F.count_if(cond) for name, cond in conditions.items()},
            )
        )
        .groupBy("worker_id")
        .agg(
            *alias_columns(tickets_per_day="sum(tickets) / count(*)"),
            *alias_columns(
                **{name: f"sum({name}) / sum(tickets)" for name in conditions}
            ),
        )
    )


def worker_segments(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each worker a ``segment`` by running k-means on the standardised profile columns.

    k-means can converge to a poor local optimum, so the lowest-cost of ``num_runs`` fits is used.
    """
    profiles = materialize(profiles)
    feature_cols = [name for name in profiles.columns if name != "worker_id"]
    if not any(
        profiles.selectExpr(
            *(f"min({name}) < max({name})" for name in feature_cols)
        ).first()
    ):
        return profiles.withColumn("segment", F.lit(0))
    features = VectorAssembler(inputCols=feature_cols, outputCol="traits").transform(
        profiles
    )
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    kmeans = KMeans(k=num_segments, maxIter=100, tol=0.01, predictionCol="segment")
    models = [kmeans.setSeed(seed).fit(features) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(*profiles.columns, "segment")
