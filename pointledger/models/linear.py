"""Linear and logistic models: fitted by MLlib, stored as a table of weights, scored as a column.

A table of weights can be read by an analyst, and scoring with it stays in generated code.
"""

import math
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointledger.functions.money import total
from pointledger.operators.frames import create_local_df
from pointledger.session import cached

INTERCEPT = "intercept"
# Weights are rounded so that the order in which tasks finish cannot show in a prediction.
WEIGHT_DECIMALS = 7
# The L2 penalty weighs as much as this many examples, so it matters only where they are few.
PENALTY = 3.0


def fit(
    examples: DataFrame, features: Mapping[str, Column], label: Column, family: str
) -> DataFrame:
    """`term, weight` rows of a `gaussian` (linear) or `binomial` (logistic) model.

    Features that never vary are left out. Without examples, or with a single outcome, the model
    is a constant.
    """
    columns = {"label": label, **features}
    numbers = examples.select(
        *(c.cast("double").alias(name) for name, c in columns.items())
    )
    with cached(numbers) as rows:
        varies = F.struct(
            *((F.min(name) < F.max(name)).alias(name) for name in columns)
        )
        count, label_sum, varying = rows.agg(
            F.count("*"), total("label"), varies
        ).first()
        terms = [name for name in features if varying[name]]
        if terms and varying["label"]:
            vectors = VectorAssembler(inputCols=terms, outputCol="features").transform(
                rows
            )
            learner = GeneralizedLinearRegression(
                family=family, regParam=PENALTY / count, tol=1e-4
            )
            model = learner.fit(vectors)
            weights = {
                INTERCEPT: model.intercept,
                **dict(zip(terms, model.coefficients)),
            }
        elif family == "binomial":
            weights = {INTERCEPT: math.log((label_sum + 1) / (count - label_sum + 1))}
        else:
            weights = {INTERCEPT: label_sum / max(count, 1)}
    rounded = [
        (term, round(float(weight), WEIGHT_DECIMALS))
        for term, weight in weights.items()
    ]
    return create_local_df(examples.sparkSession, rounded, "term string, weight double")


def score(model: DataFrame, features: Mapping[str, Column]) -> Column:
    """The weighted sum of the features; for a logistic model, the log-odds."""
    terms = {INTERCEPT: F.lit(1.0), **features}
    return sum(
        terms[term].cast("double") * weight for term, weight in sorted(model.collect())
    )


def probability(model: DataFrame, features: Mapping[str, Column]) -> Column:
    return 1 / (1 + F.exp(-score(model, features)))
