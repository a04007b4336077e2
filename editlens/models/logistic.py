"""Logistic regression persisted as a small table of weights.

MLlib fits the weights. Scoring is a plain column expression, and the model is easy to inspect.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from editlens.runtime import checkpoint_with_metrics
from editlens.sources.tables import Table, save_result

INTERCEPT = "intercept"


def train(
    examples: DataFrame, features: Sequence[str], path: str, reg_param: float = 0.01
) -> None:
    """Fit a model that predicts the boolean ``label`` from ``features`` and save its weights.

    If either class is missing, fall back to an intercept-only model of the smoothed base rate.
    """
    vectors = array_to_vector(
        expr(f"array({', '.join(map(_feature_as_double, features))})")
    )
    training_data, counts = checkpoint_with_metrics(
        examples.select(col("label").cast("double"), vectors.alias("features")),
        positive="count_if(label = 1)",
        negative="count_if(label = 0)",
    )
    if all(counts.values()):
        model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(training_data)
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    else:
        weights = {
            INTERCEPT: math.log((counts["positive"] + 1) / (counts["negative"] + 1))
        }
    terms = pa.table({"term": list(weights), "weight": list(weights.values())})
    save_result(examples.sparkSession.createDataFrame(terms).coalesce(1), path)


def load(spark: SparkSession, path: str) -> dict[str, float]:
    """Load the saved feature weights and intercept."""
    return dict(Table.open(spark, path).read().collect())


def probability(weights: Mapping[str, float]) -> Column:
    """Return the positive-class probability computed from the feature columns; never null."""
    terms = [
        (
            f"{weight!r}D"
            if name == INTERCEPT
            else f"{weight!r}D * {_feature_as_double(name)}"
        )
        for name, weight in sorted(weights.items())
    ]
    return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def _feature_as_double(feature: str) -> str:
    return f"coalesce(CAST(`{feature}` AS DOUBLE), 0D)"
