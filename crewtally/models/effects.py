"""Additive effects models over categorical features.

Training runs one grouped aggregation per feature. Each feature is fitted to the residuals of the
preceding ones, so a worker's effect is estimated after controlling for branch and hour. Effects
are stored as tables, which scales to any number of workers or branches. Unseen feature values have
zero effect.
"""

import json
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.functions.columns import ColumnOrName, column, alias_columns
from crewtally.skewsafe.joins import lookup_join
from crewtally.sources.files import HadoopFolder

_CURRENT_VERSION_FILE = "current.json"
# Statistics stored for each feature value.
_STATS_SCHEMA = "cases bigint, expected double, error double, squared_error double"


class EffectsModel(ABC):
    """Base class for additive effects models stored at ``<warehouse>/models/<name>``.

    ``features`` are categorical expressions over the input columns, ordered from coarse to fine.
    """

    def __init__(
        self, spark: SparkSession, warehouse: str, name: str, **features: ColumnOrName
    ):
        self.spark = spark
        self.features = {f"by_{key}": column(value) for key, value in features.items()}
        self._folder = HadoopFolder(spark, f"{warehouse}/models/{name}")

    def train(self, df: DataFrame, label: ColumnOrName) -> None:
        """Train a new version on ``df``. It becomes current only after it is fully written."""
        examples = df.select(
            *alias_columns(**self.features, target=self._target(column(label)))
        )
        # Additive smoothing (pseudocount 0.5) keeps the baseline valid for any input, even empty.
        total, count = examples.selectExpr(
            "coalesce(sum(target), 0)", "count(*)"
        ).first()
        baseline = (total + 0.5) / (count + 1)
        version, priors = uuid.uuid4().hex, {}
        examples = self._start(examples, baseline)
        for feature in self.features:
            expected = self._mean(F.col("_score"))
            residual = F.col("target") - expected
            feature_stats = examples.groupBy(feature).agg(
                *alias_columns(
                    cases="count(*)",
                    expected=F.avg(expected),
                    error=F.sum(residual),
                    squared_error=F.sum(residual * residual),
                )
            )
            feature_stats.write.parquet(f"{self._folder.path}/{version}/{feature}")
            prior = _estimate_prior_strength(self._evidence(examples, version, feature))
            if prior is not None:
                priors[feature] = prior
                examples = self._add_effect(examples, version, feature, prior)
        metadata = {"version": version, "baseline": baseline, "prior_cases": priors}
        self._folder.write_text(_CURRENT_VERSION_FILE, json.dumps(metadata, indent=1))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the current stored version's prediction as ``output_col``."""
        metadata_json = self._folder.read_text(_CURRENT_VERSION_FILE)
        if metadata_json is None:
            raise FileNotFoundError(f"no model has been trained at {self._folder.path}")
        metadata = json.loads(metadata_json)
        scored = self._start(df.withColumns(self.features), metadata["baseline"])
        for feature, prior in metadata["prior_cases"].items():
            scored = self._add_effect(scored, metadata["version"], feature, prior)
        return scored.select(
            *df.columns, self._prediction(F.col("_score")).alias(output_col)
        )

    def _start(self, df: DataFrame, baseline: float) -> DataFrame:
        return df.withColumn("_score", self._link(F.lit(baseline)))

    def _add_effect(
        self, df: DataFrame, version: str, feature: str, prior: float
    ) -> DataFrame:
        """Adjust scores by each feature value's mean residual, shrunk by pseudocount ``prior``."""
        expected = F.col("expected")
        corrected = expected + F.col("error") / (F.col("cases") + prior)
        effects = self._evidence(df, version, feature).select(
            feature, (self._link(corrected) - self._link(expected)).alias("_effect")
        )
        updated_score = F.expr("_score + coalesce(_effect, 0)")
        return (
            lookup_join(df, effects, [feature])
            .withColumn("_score", updated_score)
            .drop("_effect")
        )

    def _evidence(self, df: DataFrame, version: str, feature: str) -> DataFrame:
        schema = (
            f"{feature} {df.schema[feature].dataType.simpleString()}, {_STATS_SCHEMA}"
        )
        return self.spark.read.schema(schema).parquet(
            f"{self._folder.path}/{version}/{feature}"
        )

    @abstractmethod
    def _target(self, label: Column) -> Column:
        """Convert the label to the double-typed target whose mean is modelled."""

    @abstractmethod
    def _link(self, mean: Column) -> Column:
        """Apply the link function, mapping a target mean to the scale where effects are additive."""

    @abstractmethod
    def _mean(self, score: Column) -> Column:
        """Apply the inverse of :meth:`_link`."""

    @abstractmethod
    def _prediction(self, score: Column) -> Column:
        """Convert a score to a prediction on the label's original scale."""


class ProbabilityModel(EffectsModel):
    """Predicts the probability that a binary label is 1. Effects multiply the odds."""

    def _target(self, label: Column) -> Column:
        return label.cast("double")

    def _link(self, mean: Column) -> Column:
        return F.log(F.try_divide(mean, 1 - mean))

    def _mean(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-score))

    def _prediction(self, score: Column) -> Column:
        return self._mean(score)


class DurationModel(EffectsModel):
    """Predicts the approximate median of a non-negative duration. Effects are multiplicative."""

    def _target(self, label: Column) -> Column:
        return F.log1p(label)

    def _link(self, mean: Column) -> Column:
        return mean

    def _mean(self, score: Column) -> Column:
        return score

    def _prediction(self, score: Column) -> Column:
        return F.greatest(F.expm1(score), F.lit(0.0))


def _estimate_prior_strength(feature_stats: DataFrame) -> float | None:
    """Estimate the sample size at which a feature value's mean residual is shrunk by half.

    This is the empirical Bayes estimate: the per-observation variance divided by the between-group
    variance in excess of sampling noise. Returns None if noise alone explains the differences.
    """
    noise, signal = feature_stats.selectExpr(
        "sum(squared_error)",
        "sum(error * error / cases) - count(*) * sum(squared_error) / sum(cases)",
    ).first()
    return noise / signal if signal and signal > 0 else None
