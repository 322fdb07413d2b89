"""Passenger, wide-set and churn-sample jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_views
from tillwise.plans import churn_model, survival_data, wide_data

CASES = [
    (survival_data.passenger_vocabularies, survival_data.PASSENGER_VOCABULARIES_SQL),
    (survival_data.passenger_category_codes, survival_data.PASSENGER_CATEGORY_CODES_SQL),
    (survival_data.passenger_mapped_categories, survival_data.PASSENGER_MAPPED_CATEGORIES_SQL),
    (survival_data.passenger_batches, survival_data.PASSENGER_BATCHES_SQL),
    (survival_data.passenger_one_hot, survival_data.PASSENGER_ONE_HOT_SQL),
    (survival_data.passenger_feature_vectors, survival_data.PASSENGER_FEATURE_VECTORS_SQL),
    (survival_data.passenger_distributions, survival_data.PASSENGER_DISTRIBUTIONS_SQL),
    (wide_data.wide_kfold, wide_data.WIDE_KFOLD_SQL),
    (wide_data.wide_ingest, wide_data.WIDE_INGEST_SQL),
    (survival_data.passengers_ingest, survival_data.PASSENGERS_INGEST_SQL),
    (wide_data.fold_class_counts, wide_data.FOLD_CLASS_COUNTS_SQL),
    (wide_data.wide_feature_profile, wide_data.WIDE_FEATURE_PROFILE_SQL),
    (wide_data.wide_feature_drift, wide_data.WIDE_FEATURE_DRIFT_SQL),
    (wide_data.majority_vote, wide_data.MAJORITY_VOTE_SQL),
    (wide_data.vote_matches, wide_data.VOTE_MATCHES_SQL),
    (wide_data.model_comparison, wide_data.MODEL_COMPARISON_SQL),
    (churn_model.churn_train_test_split, churn_model.CHURN_TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql, rel=1e-9)
