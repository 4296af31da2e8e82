"""Logistic regression over categorical features. The model is stored as a weights table and scored in plain SQL."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.operators.sequence import running_sum, build_sliced_window
from chronomart.sources.scratch import materialize, short_lived_tables
from chronomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Number of hash buckets per feature. Hashing bounds the model size while giving every value a weight.
VALUE_BUCKETS = 2**18

_INTERCEPT = "intercept"


@dataclass(frozen=True)
class ClassifierMetrics:
    """Ranking metrics on the labelled holdout set. `auc` is None unless both classes are present."""

    examples: int
    auc: float | None


def held_out(key: str) -> Column:
    """Flag every fifth key for the holdout set, so that the model is evaluated on keys it was not trained on."""
    return F.expr(f"coalesce({key} % 5 = 0, false)").alias("is_held_out")


@dataclass(frozen=True)
class Classifier:
    """A model that is stored in the table `weights` and writes its scores to the column `probability`.

    Each feature is a low-cardinality SQL expression, with null as its own category. Training and evaluation
    expect the boolean columns `label` and `is_held_out`.
    """

    weights: str
    features: Mapping[str, str]
    probability: str

    def train(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Train on the labelled rows outside the holdout set, and publish the weights.

        Identical examples are aggregated into weighted rows, so solver cost does not grow with the row count.
        """
        spark = warehouse.spark
        # Add a featureless example of weight 0.5 per class, so the fit is defined even if a class is missing.
        prior = spark.range(2, numPartitions=1).selectExpr(
            "array('') AS terms", "double(id) AS label", "0.5D AS n"
        )
        with short_lived_tables():
            examples = materialize(
                df.where("label IS NOT NULL AND NOT is_held_out")
                .groupBy(
                    F.array(*map(self._term, self.features)).alias("terms"),
                    F.expr("double(label) AS label"),
                )
                .agg(F.expr("double(count(*)) AS n"))
            ).unionByName(prior)
            terms = sorted(
                term
                for (term,) in examples.select(F.explode("terms")).distinct().collect()
            )
            vectors = CountVectorizerModel.from_vocabulary(
                terms, "terms", "features"
            ).transform(examples)
            model = LogisticRegression(weightCol="n", regParam=0.01, tol=1e-4).fit(
                vectors
            )
        weights = pa.table(
            {
                "term": [*terms, _INTERCEPT],
                "weight": [*model.coefficients.toArray(), model.intercept],
            }
        )
        warehouse.publish(
            self.weights, spark.createDataFrame(weights).where("term != ''").coalesce(1)
        )

    def is_trained(self, warehouse: Warehouse) -> bool:
        return warehouse.snapshot().has(self.weights)

    def score(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add the probability predicted by the stored model to each row."""
        weights = dict(warehouse.read(self.weights).collect())
        log_odds = F.lit(weights[_INTERCEPT])
        for name in self.features:
            feature_weights = {
                term: weight
                for term, weight in weights.items()
                if term.startswith(f"{name}=")
            }
            weight_map = F.from_json(
                F.lit(json.dumps(feature_weights)), "map<string, double>"
            )
            log_odds += F.coalesce(
                F.try_element_at(weight_map, self._term(name)), F.lit(0.0)
            )
        return df.withColumn(self.probability, 1 / (1 + F.exp(-log_odds)))

    def held_out_quality(self, scored_df: DataFrame) -> ClassifierMetrics:
        """Compute and log the exact area under the ROC curve on the labelled holdout set."""
        with short_lived_tables():
            counts_by_score = materialize(
                scored_df.where("is_held_out AND label IS NOT NULL")
                .groupBy(self.probability)
                .agg(
                    F.expr("count_if(label) AS positives"),
                    F.expr("count_if(NOT label) AS negatives"),
                )
            )
            ranked = (
                build_sliced_window(counts_by_score, [], [self.probability])
                .add(no_higher=running_sum("negatives"))
                .rows
            )
            sum_exprs = (
                "positives",
                "negatives",
                "positives * (no_higher - negatives / 2)",
            )
            positives, negatives, u_statistic = ranked.selectExpr(
                *(f"coalesce(sum({expr}), 0)" for expr in sum_exprs)
            ).first()
        metrics = ClassifierMetrics(
            positives + negatives,
            u_statistic / (positives * negatives) if positives * negatives else None,
        )
        logger.info("%s on held-out rows: %s", self.probability, metrics)
        return metrics

    def _term(self, name: str) -> Column:
        """Encode a feature as the string `name=bucket`."""
        return F.expr(
            f"concat('{name}=', pmod(xxhash64(string({self.features[name]})), {VALUE_BUCKETS}))"
        )
