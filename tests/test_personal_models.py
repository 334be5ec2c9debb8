"""Tests for content-based, neighbourhood and factor models, using exact results or holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from halfstar.plans.retraining import fold_in_users
from tests import brute_force
from tests.samples import BIG_ID, make_enriched_rows, make_two_cluster_ratings
from tests.support import assert_same_rows, make_ratings_df


def features_of(title, genres):
    year = brute_force.year_of(title)
    decade_features = [] if year is None else [("decade", str(year // 10 * 10))]
    return [("tag", tag) for tag in brute_force.tags_of(genres)] + decade_features


def exact_content_weights(train: pd.DataFrame):
    feature_rows = list(map(features_of, train.title, train.genres))
    features = sorted({feature for row in feature_rows for feature in row})
    design = np.array(
        [[feature in row for feature in features] for row in feature_rows], dtype=float
    )
    centred = (train.rating - train.rating.mean()).to_numpy()
    weights = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(features)), design.T @ centred
    )
    return [
        (*feature, int(n), w)
        for feature, n, w in zip(features, design.sum(0), weights, strict=True)
    ]


@pytest.fixture(scope="module")
def camps(spark):
    """Return ratings for two user clusters, plus two users with only 3 and 12 unrated movies."""
    heavy_user_ratings = [
        (user, BIG_ID + movie, 3.0) for user in (3, 12) for movie in range(user, 40)
    ]
    return make_ratings_df(
        spark, make_enriched_rows(make_two_cluster_ratings() + heavy_user_ratings)
    )


def test_repeated_fold_in_preserves_saved_movie_factors(spark, odd_data, tmp_path):
    first = fold_in_users(spark, odd_data, str(tmp_path))
    second = fold_in_users(spark, odd_data, str(tmp_path), lam=9.0)
    assert first.notes["frozen"] == second.notes["frozen"]
    assert_same_rows(
        *(
            version.read("vectors").where("kind != 'user'").drop("lam")
            for version in (first, second)
        )
    )
