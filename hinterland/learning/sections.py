"""Classify places as city sections, to detect neighbourhoods that the city list misses."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.functions.names import name_key
from hinterland.learning.features import (
    HOLDOUT_MODULUS,
    assemble_features,
    indicator,
    is_held_out,
    linear_predictor,
    name_features,
)
from hinterland.model import CatchmentModel
from hinterland.operators.assignment import attach_hub_columns
from hinterland.operators.cleaning import (
    MEASURE_COLUMNS,
    SECTION_CODE,
    select_distinct_records,
    is_populated_place,
)
from hinterland.operators.hub_search import HubSearch
from hinterland.operators.joins import join_lookup
from hinterland.runtime import Measured, materialize

log = logging.getLogger(__name__)

# Towns of at least this population are candidate parent cities, searched with the default reach.
CITY_MODEL = CatchmentModel(threshold=20_000)
RIDGE_PENALTY = 1e-3
# Training stops when the relative loss improvement falls below this; iterations are not capped.
TOLERANCE = 1e-6
_MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class SectionScores:
    """Per-record scores, and the ROC AUC on the holdout set (None if undefined)."""

    scores: DataFrame
    area_under_roc: float | None


def learn_city_sections(gazetteer: DataFrame) -> SectionScores:
    """Predict the probability that each populated place with a feature code is a city section.

    A logistic regression uses the record's population, its name, and its relation to the
    highest-scoring nearby city. Feature codes are used only as labels, never as model inputs.
    """
    places = _prepare_coded_places(gazetteer)
    held_out = F.col("held_out")
    features = _build_features()
    examples = materialize(
        join_lookup(
            _with_best_city(places),
            _count_suffixes_out_of_fold(places.frame),
            ["suffix", "fold"],
        ).select(
            "geonameid",
            "held_out",
            "is_section",
            *alias_columns(label=indicator(F.col("is_section")), **features),
        ),
        training_share=F.avg(F.when(~held_out, F.col("label"))),
        held_out_share=F.avg(F.when(held_out, F.col("label"))),
    )

    train_positive_rate = examples.metrics["training_share"] or 0.0
    score = F.lit(train_positive_rate)
    if 0 < train_positive_rate < 1:
        regression = LogisticRegression(
            regParam=RIDGE_PENALTY, tol=TOLERANCE, maxIter=_MAX_INT
        )
        model = regression.fit(
            assemble_features(examples.frame.filter(~held_out), list(features))
        )
        score = 1 / (1 + F.exp(-linear_predictor(model, list(features))))
    scored_df = examples.frame.withColumn("score", score)

    auc = None
    if 0 < (examples.metrics["held_out_share"] or 0.0) < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored_df.filter(held_out))
    log.info("Held-out area under the ROC curve: %s", auc)
    return SectionScores(
        scored_df.select("geonameid", "held_out", "is_section", "score"), auc
    )


def _prepare_coded_places(gazetteer: DataFrame) -> Measured:
    coded_df = gazetteer.filter(is_populated_place() & F.isnotnull("feature_code"))
    derived_cols = alias_columns(
        held_out=is_held_out(),
        is_section=F.col("feature_code") == SECTION_CODE,
        key=name_key(F.coalesce("asciiname", "name")),
        **name_features(),
    )
    places_df = select_distinct_records(
        coded_df, *MEASURE_COLUMNS, "admin2_code", *derived_cols
    )
    suffix = F.regexp_extract("key", "[ -]([^ -]+)$", 1)
    fold = F.pmod("geonameid", F.lit(HOLDOUT_MODULUS))
    return materialize(
        places_df.withColumns({"suffix": F.coalesce(suffix, F.lit("")), "fold": fold})
    )


def _count_suffixes_out_of_fold(places_df: DataFrame) -> DataFrame:
    """Count section and non-section training records per name suffix, such as North or Harbour.

    Each fold gets the counts from the other folds only, to avoid target leakage.
    """
    conditions = {
        "suffix_sections": F.col("is_section"),
        "suffix_others": ~F.col("is_section"),
    }
    counts = {
        name: F.count_if(condition & ~F.col("held_out"))
        for name, condition in conditions.items()
    }
    suffix_window = Window.partitionBy("suffix")
    out_of_fold_counts = {
        name: F.sum(name).over(suffix_window) - F.col(name) for name in counts
    }
    return (
        places_df.groupBy("suffix", "fold")
        .agg(*alias_columns(**counts))
        .withColumns(out_of_fold_counts)
    )


def _with_best_city(places: Measured) -> DataFrame:
    """Join each place to the highest-scoring city whose reach covers it, if any."""
    cities = places.frame.filter(CITY_MODEL.is_hub()).withColumn(
        "radius_km", CITY_MODEL.reach()
    )
    cities = materialize(cities)
    city_cols = {
        "city_population": "population",
        "city_key": "key",
        "city_district": "admin2_code",
    }
    return attach_hub_columns(
        HubSearch(cities, CITY_MODEL).best(places.frame), cities, **city_cols
    )


def _build_features() -> dict[str, Column]:
    is_near_city = F.col("metro_id") != F.col("geonameid")
    log_population = F.log1p(F.greatest("population", F.lit(0)))
    has_suffix = indicator(F.col("suffix") != "")

    def zero_unless_near_city(value: Column) -> Column:
        return F.when(is_near_city, value).otherwise(0.0)

    return {
        **{name: F.col(name) for name in name_features()},
        "has_suffix": has_suffix,
        "log_suffix_sections": has_suffix * F.log1p("suffix_sections"),
        "log_suffix_others": has_suffix * F.log1p("suffix_others"),
        "has_population": indicator(F.col("population") > 0),
        "log_population": log_population,
        "log_population_squared": log_population**2,
        "near_city": indicator(is_near_city),
        "city_pull": zero_unless_near_city(CITY_MODEL.score()),
        "log_city_km": zero_unless_near_city(F.log1p("distance_km")),
        "log_city_population": zero_unless_near_city(F.log("city_population")),
        "bears_city_name": indicator(is_near_city & F.contains("key", "city_key")),
        "in_city_district": indicator(
            is_near_city & (F.col("admin2_code") == F.col("city_district"))
        ),
    }
