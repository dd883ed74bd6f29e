"""Impute missing populations for settlements that cleaning would otherwise drop."""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.functions.geo import is_located
from hinterland.learning.features import (
    assemble_features,
    indicator,
    is_held_out,
    linear_predictor,
    name_features,
)
from hinterland.operators import grid
from hinterland.operators.cleaning import (
    INHABITED_CODES,
    select_distinct_records,
    is_settlement,
)
from hinterland.operators.joins import join_lookup
from hinterland.runtime import materialize

log = logging.getLogger(__name__)

NEIGHBOURHOOD_SIZES_KM = (10, 40)
# Pseudo-count of average places that shrinks a neighbourhood's mean residual towards zero.
PRIOR_WEIGHT = 5
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class PopulationEstimates:
    """Predictions, and root mean square log errors on the holdout set (None if it is empty)."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def learn_missing_population(gazetteer: DataFrame) -> PopulationEstimates:
    """Predict a population for every held-out or unlabelled settlement.

    The baseline is the geometric mean population per feature code. A ridge regression predicts
    the residual from the baseline, using name features and nearby training records.
    """
    settlements_df = _with_baseline(gazetteer)
    feature_cols = [*name_features(), *INHABITED_CODES]
    features_df = settlements_df.withColumns(
        {c: indicator(F.col("feature_code") == c) for c in INHABITED_CODES}
    )
    for cell_km in NEIGHBOURHOOD_SIZES_KM:
        features_df = _with_neighbourhood_features(features_df, settlements_df, cell_km)
        feature_cols += [f"departure_{cell_km}", f"density_{cell_km}"]

    examples = materialize(
        features_df.select(
            "geonameid", "truth", "baseline", "departure", *feature_cols
        ),
        training=F.count("departure"),
        spread=F.stddev_pop("departure"),
    )
    is_training = F.isnotnull("departure")
    estimate = F.col("baseline")
    if (
        examples.metrics["training"] > len(feature_cols)
        and examples.metrics["spread"] > 0
    ):
        regression = LinearRegression(
            labelCol="departure", regParam=RIDGE_PENALTY, solver="normal"
        )
        model = regression.fit(
            assemble_features(examples.frame.filter(is_training), feature_cols)
        )
        estimate += linear_predictor(model, feature_cols)

    inference_df = examples.frame.filter(~is_training)
    scored = materialize(
        inference_df.select(
            "geonameid", "truth", "baseline", estimate.alias("estimate")
        ),
        error=_rms_log_error("estimate"),
        baseline_error=_rms_log_error("baseline"),
    )
    log.info(
        "Held-out log error %(error)s, baseline %(baseline_error)s", scored.metrics
    )
    predictions_df = scored.frame.select(
        "geonameid",
        *alias_columns(
            held_out=F.isnotnull("truth"), predicted_population=F.exp("estimate")
        ),
    )
    return PopulationEstimates(predictions_df, **scored.metrics)


def _with_baseline(gazetteer: DataFrame) -> DataFrame:
    """Return the settlements with their log population (``truth``) and its ``baseline`` estimate.

    The residual, ``departure``, is null outside the training set, which prevents label leakage.
    """
    log_population = F.when(F.col("population") > 0, F.log("population"))
    settlements_df = select_distinct_records(
        gazetteer.filter(is_settlement()),
        "feature_code",
        "latitude",
        "longitude",
        *alias_columns(truth=log_population, **name_features()),
    )
    label = F.when(~is_held_out(), F.col("truth"))
    feature_code = F.col("feature_code")
    mean_aggs = {
        name: F.avg(F.when(feature_code == name, label)) for name in INHABITED_CODES
    }
    materialized = materialize(settlements_df, overall=F.avg(label), **mean_aggs)
    code_means = [
        F.when(feature_code == name, materialized.metrics[name])
        for name in INHABITED_CODES
    ]
    baseline = F.coalesce(*code_means, F.lit(materialized.metrics["overall"] or 0.0))
    return materialized.frame.withColumns(
        {"baseline": baseline, "departure": label - baseline}
    )


def _with_neighbourhood_features(
    df: DataFrame, settlements_df: DataFrame, cell_km: int
) -> DataFrame:
    """Add the log density and smoothed leave-one-out mean residual of each row's grid cell."""
    cell_key = F.when(is_located(), grid.cell_key(grid.to_cartesian(), cell_km))
    cell_stats_df = settlements_df.groupBy(cell_key.alias("cell")).agg(
        *alias_columns(
            places=F.count("*"), known=F.count("departure"), summed=F.sum("departure")
        )
    )
    neighbour_sum = F.col("summed") - F.coalesce("departure", F.lit(0.0))
    neighbour_count = F.col("known") - indicator(F.isnotnull("departure"))
    return join_lookup(
        df.withColumn("cell", cell_key), cell_stats_df, ["cell"], "left"
    ).select(
        *df.columns,
        F.coalesce(neighbour_sum / (neighbour_count + PRIOR_WEIGHT), F.lit(0.0)).alias(
            f"departure_{cell_km}"
        ),
        F.log(F.coalesce("places", F.lit(1))).alias(f"density_{cell_km}"),
    )


def _rms_log_error(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.col(prediction_col) - F.col("truth")) ** 2))
