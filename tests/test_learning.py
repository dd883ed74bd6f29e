"""Tests for the ML models, covering holdout accuracy and label leakage."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from hinterland.learning.population import learn_missing_population
from hinterland.learning.sections import learn_city_sections
from hinterland.learning.sites import learn_hub_sites
from hinterland.operators.cleaning import is_settlement
from hinterland.queries import inputs
from hinterland.queries.shared_sql import IS_LOCATED
from tests.support import (
    index_by_id,
    make_gazetteer_df,
    on_sphere,
    make_places_df,
    make_record,
    run_sql,
)


def collect_column_by_id(df, column):
    return {geonameid: row[column] for geonameid, row in index_by_id(df).items()}


def test_population_model_beats_feature_code_mean_without_label_leakage(
    spark, data_folder
):
    gazetteer_df = inputs.read_gazetteer(spark, data_folder)
    result = learn_missing_population(gazetteer_df)
    predictions = collect_column_by_id(result.predictions, "predicted_population")

    settlements = gazetteer_df.where(is_settlement()).distinct().collect()
    train_labels_by_code = defaultdict(list)
    holdout = []
    for place in (place for place in settlements if (place.population or 0) > 0):
        if place.geonameid % 5:
            train_labels_by_code[place.feature_code].append(math.log(place.population))
        else:
            holdout.append(place)

    def compute_rmse(predict):
        return math.sqrt(
            fmean((predict(p) - math.log(p.population)) ** 2 for p in holdout)
        )

    train_labels = [
        label for labels in train_labels_by_code.values() for label in labels
    ]
    baseline_rmse = compute_rmse(
        lambda place: fmean(train_labels_by_code.get(place.feature_code, train_labels))
    )
    assert len(predictions) == len(settlements) - len(train_labels)
    assert result.error == pytest.approx(
        compute_rmse(lambda p: math.log(predictions[p.geonameid]))
    )
    assert result.error < result.baseline_error == pytest.approx(baseline_rmse)

    perturbed_labels = F.expr("if(geonameid % 5 = 0, 9000000, population)")
    refit_df = learn_missing_population(
        gazetteer_df.withColumn("population", perturbed_labels)
    ).predictions
    assert collect_column_by_id(refit_df, "predicted_population") == pytest.approx(
        predictions
    )


def test_section_classifier_meets_auc_threshold_without_label_leakage(
    spark, data_folder
):
    gazetteer_df = inputs.read_gazetteer(spark, data_folder)
    result = learn_city_sections(gazetteer_df)
    holdout_pdf = result.scores.where("held_out").toPandas()
    positives, negatives = (
        holdout_pdf.score[holdout_pdf.is_section == v].to_numpy() for v in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.8 and result.area_under_roc == pytest.approx(auc, abs=0.005)

    flip_labels_sql = (
        "if(geonameid % 5 = 0 AND feature_code = 'PPLX', 'PPL', feature_code)"
    )
    refit_df = learn_city_sections(
        gazetteer_df.withColumn("feature_code", F.expr(flip_labels_sql))
    ).scores
    assert collect_column_by_id(refit_df, "score") == pytest.approx(
        collect_column_by_id(result.scores, "score")
    )


def test_section_classifier_handles_high_cardinality_suffixes(spark):
    feature_codes = ("PPL", "PPLX")
    rows = (
        make_record(
            i, name=f"Aby end{i // 10}", feature_code=feature_codes[i // 10 % 2]
        )
        for i in range(2000)
    )
    assert learn_city_sections(make_gazetteer_df(spark, *rows)).area_under_roc > 0.99


def test_models_return_valid_predictions_for_edge_case_rows(spark, awkward_folder):
    gazetteer_df = inputs.read_gazetteer(spark, awkward_folder)
    populations = collect_column_by_id(
        learn_missing_population(gazetteer_df).predictions, "predicted_population"
    )
    scores = collect_column_by_id(learn_city_sections(gazetteer_df).scores, "score")
    labeled_df = gazetteer_df.where(
        "feature_class = 'P' AND feature_code IS NOT NULL"
    ).distinct()
    assert populations and all(
        0 < population < math.inf for population in populations.values()
    )
    assert len(scores) == labeled_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_models_handle_insufficient_training_data(spark):
    gazetteer_df = make_gazetteer_df(
        spark, make_record(5, 100), make_record(6, None, None, name=None)
    )
    populations = collect_column_by_id(
        learn_missing_population(gazetteer_df).predictions, "predicted_population"
    )
    section_result = learn_city_sections(gazetteer_df)
    assert populations == {5: 1.0, 6: 1.0}
    assert (
        collect_column_by_id(section_result.scores, "score") == {5: 0, 6: 0}
        and section_result.area_under_roc is None
    )


@pytest.mark.parametrize("folder", ["data_folder", "awkward_folder"])
def test_hub_sites_converge_and_beat_largest_cities_baseline(request, spark, folder):
    folder = request.getfixturevalue(folder)
    sql = f"FROM places WHERE population > 0 AND {IS_LOCATED} ORDER BY population DESC, geonameid"
    places_pdf = run_sql(sql, folder).to_pandas()
    weights = places_pdf.population.to_numpy()
    positions = np.array(
        list(map(on_sphere, places_pdf.latitude, places_pdf.longitude))
    )

    def compute_squared_distances(sites):
        return ((positions[:, None] - np.array(sites)) ** 2).sum(axis=2)

    def compute_cost(sites):
        return weights @ compute_squared_distances(sites).min(axis=1)

    rows = learn_hub_sites(inputs.places(spark, folder)).orderBy("site_no").collect()
    sites = [on_sphere(row.latitude, row.longitude) for row in rows]
    cluster_masks = [
        compute_squared_distances(sites).argmin(axis=1) == index for index in range(20)
    ]
    weighted_sums = [weights[mask] @ positions[mask] for mask in cluster_masks]
    assert [row.site_no for row in rows] == list(range(1, 21))
    assert [row[3:] for row in rows] == [
        (mask.sum(), weights[mask].sum()) for mask in cluster_masks
    ]
    assert compute_cost(
        [vector / np.linalg.norm(vector) for vector in weighted_sums]
    ) >= 0.99 * compute_cost(sites)
    assert compute_cost(sites) <= compute_cost(positions[:20])


def test_fits_one_site_per_distinct_position_when_fewer_than_requested(spark):
    places_df = make_places_df(
        spark,
        (1, 5, 1.0, 180.0),
        (2, 7, 1.0, -180.0),
        (3, 2, 90.0, 0.0),
        (4, 0),
        (5, 9, None),
    )
    sites = learn_hub_sites(places_df).collect()
    assert sorted((round(s.latitude), s.place_count, s.population) for s in sites) == [
        (1, 2, 12),
        (90, 1, 2),
    ]


def test_seeding_finds_low_weight_outliers_despite_dense_cluster(spark):
    dense_cluster = [(i, 100_000, i / 1e9, 0.0) for i in range(5_000)]
    outliers = [(10_000 + i, 1, 10.0 * i, 90.0) for i in range(4)]
    sites = learn_hub_sites(
        make_places_df(spark, *dense_cluster, *outliers), count=5
    ).collect()
    assert sorted(site.place_count for site in sites) == [1, 1, 1, 1, 5_000]
