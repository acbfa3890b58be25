"""Generalized linear models that are fitted on the cluster and applied as plain column expressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.checkpoints import materialize, measured

CUTOFF = date(2024, 10, 1)
"""Default train/test split date. Models are trained on the orders before it and evaluated on the rest."""

# Just enough regularization to keep the fit well-defined when a feature is constant or separates the labels.
_L2_REG_PARAM = 1e-4
# Keeps predictions finite for rows far outside the range of the training data.
_MAX_LINEAR_PREDICTOR = 30.0


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Fit a logistic model and return the probability of ``label``, or ``untrained`` if there is no training data."""
    return _fit_glm(train_df, features, label, untrained, "binomial")


def fit_poisson(
    train_df: DataFrame, features: Sequence[Column], label: Column, untrained: Column
) -> Column:
    """Fit a Poisson model and return the expected ``label`` count, or ``untrained`` if there is no training data."""
    return _fit_glm(train_df, features, label, untrained, "poisson")


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    untrained: Column,
    family: str,
) -> Column:
    feature_array = F.array(*(feature.cast("double") for feature in features))
    assembled_df = train_df.select(
        array_to_vector(feature_array).alias("features"),
        label.cast("double").alias("label"),
    )
    assembled_df, label_range = measured(
        materialize, assembled_df, lowest=F.min("label"), highest=F.max("label")
    )
    if label_range["lowest"] is None:
        return untrained.cast("double")
    if label_range["lowest"] == label_range["highest"]:
        return F.lit(label_range["lowest"])
    model = GeneralizedLinearRegression(family=family, regParam=_L2_REG_PARAM).fit(
        assembled_df
    )
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(model.coefficients, features)
    )
    odds_or_count = F.exp(
        F.least(sum(terms, F.lit(model.intercept)), F.lit(_MAX_LINEAR_PREDICTOR))
    )
    return (
        odds_or_count / (1 + odds_or_count) if family == "binomial" else odds_or_count
    )
