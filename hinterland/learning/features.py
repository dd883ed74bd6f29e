"""Shared helpers for the supervised models: holdout split, name features and linear scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One in five records, selected by id, is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    return F.col("geonameid") % HOLDOUT_MODULUS == 0


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def name_features() -> dict[str, Column]:
    """Build name features: well-known places tend to have alternate names, sections compound ones."""
    alternate_count = F.coalesce(
        F.regexp_count("alternatenames", F.lit("[^,]+")), F.lit(0)
    )
    return {
        "has_alternates": indicator(alternate_count > 0),
        "log_alternates": F.log1p(alternate_count),
        "has_hyphen": indicator(F.col("name").contains("-")),
        "has_several_words": indicator(F.trim("name").contains(" ")),
    }


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that the estimators train on."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return a fitted model's linear predictor as a column, so scoring needs no feature vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        F.col(name) * weight for name, weight in zip(feature_cols, weights, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
