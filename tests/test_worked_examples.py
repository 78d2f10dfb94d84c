"""Tests for jobs against small hand-computed examples covering ties, nulls and time boundaries."""

from math import sqrt

import pytest

from botsieve.plans import (
    evaluation,
    exploration,
    features,
    languages,
    posts,
    profiles,
    scoring,
)
from botsieve.plans.training_file import validate_account_rows
from tests.rows import (
    TEST_ID,
    TRAIN_IDS,
    day,
    make_label_entry,
    make_training_row,
    node,
    make_post,
    make_profile,
    make_check_request,
)
from tests.support import index_by_key

# The nine numeric feature values of a default training row.
NUMBERS = [10, 10, 10, 10, 0.1, 0.1, 0.1, 1402, 0.1]


@pytest.fixture
def flagged(tables) -> str:
    """Write train rows with tied ``verified`` counts and one null, plus a test row with unseen values."""
    train_rows = [
        make_training_row(account_id, verified=flag)
        for account_id, flag in zip(TRAIN_IDS, ["True", "False", None])
    ]
    return tables(
        account_rows=[
            *train_rows,
            make_training_row(TEST_ID, verified="TRUE", account_type="human"),
        ]
    )


@pytest.fixture
def logged(tables) -> str:
    """Write descending scores for a human, two bots and a human, plus one duplicate and two invalid rows."""
    rows = [
        (1, "human", 0.9),
        (2, "bot", 0.5),
        (3, "bot", 0.5),
        (3, "bot", 0.5),
        (4, "human", 0.0),
    ]
    rows += [(5, "human", float("nan")), (6, "Bot", 1.0)]
    columns = ("account_id", "account_type", "score")
    return tables(
        model_scores=[dict(zip(columns, row), model_name="m", fold=0) for row in rows]
    )


def test_category_index(spark, flagged):
    index_df = features.category_index(spark, flagged)
    assert sorted(
        index_df.filter("column_name IN ('verified', 'account_type')").collect()
    ) == [
        ("account_type", "bot", 3, 0),
        ("verified", "False", 1, 0),
        ("verified", "True", 1, 1),
    ]


def test_indexed_and_one_hot_vectors(spark, flagged):
    assert sorted(features.indexed_feature_vectors(spark, flagged).collect()) == [
        (1, "train", 0, [0, 1, 0, 0, 0, *NUMBERS]),
        (2, "train", 0, [0, 0, 0, 0, 0, *NUMBERS]),
        (3, "train", 0, [0, 2, 0, 0, 0, *NUMBERS]),
        (8, "test", None, [0, 2, 0, 0, 0, *NUMBERS]),
    ]
    one_hot = index_by_key(
        features.one_hot_feature_vectors(spark, flagged), "id", "features"
    )
    assert one_hot[1] == [1, 0, 0, 1, 0, 1, 0, 1, 0, 1, 0, *NUMBERS]
    assert one_hot[3] == one_hot[8] == [1, 0, 0, 0, 1, 1, 0, 1, 0, 1, 0, *NUMBERS]


def test_pr_curve_and_f_measure_tie_break(spark, logged):
    assert [
        row[1:] for row in sorted(evaluation.pr_curve(spark, logged).collect())
    ] == [
        (0, None, 0.0, 1.0),
        (1, 0.9, 0.5, 1.0),
        (2, 0.5, 0.5, 1 / 3),
        (3, 0.0, 1.0, 0.5),
    ]
    assert evaluation.best_f_threshold(spark, logged).collect() == [
        ("m", 0.9, 1.0, 0.5, 2 / 3)
    ]


def test_request_features_use_only_data_at_or_before_request_time(spark, tables):
    data_dir = tables(
        account_profiles=[
            make_profile(1, 10, followers_count=1),
            make_profile(1, 15, lookup_error="protected"),
            make_profile(1, 20, followers_count=None),
        ],
        posts=[
            *[
                make_post(
                    1, created_at=day(10), received_at=day(40), retweeted_status_id=7
                )
            ]
            * 2,
            make_post(2, created_at=day(10)),
            make_post(3, created_at=day(20)),
        ],
        check_requests=[
            make_check_request(i, "@user1", day_offset)
            for i, day_offset in enumerate([9.999, 10, 19.999, 20])
        ],
    )
    feature_rows = sorted(
        profiles.request_features_as_of(spark, data_dir, depth=2).collect()
    )
    assert [row[2:7] for row in feature_rows] == [
        (None, None, None, 0, 0.0),
        (day(10), 1, 110, 2, 0.5),
        (day(10), 1, 119, 2, 0.5),
        (day(20), None, 120, 2, 0.0),
    ]


def test_timeline_depth_effect_and_model_audit(spark, tables):
    history = [
        make_post(1, retweeted_status_id=7),
        make_post(2, retweeted_status_id=7),
        make_post(3),
        make_post(4),
    ]
    data_dir = tables(
        posts=[*history, make_post(5, 2), make_post(6, 2), make_post(6, 2)],
        account_profiles=[
            make_profile(1),
            make_profile(2),
            make_profile(3, listed_count=None),
            make_profile(4),
        ],
        account_labels=[
            *(make_label_entry(i, i) for i in (1, 2, 3)),
            make_label_entry(4, 4, "Bot"),
            make_label_entry(5, 4),
        ],
        forest_nodes=[
            node(0, 1, 0.5, "retweets", threshold=0),
            node(0, 2, 0.75),
            node(0, 3, 0.5),
        ],
    )
    (depth_effect,) = scoring.timeline_depth_effect(
        spark, data_dir, shallow=2, deep=3
    ).collect()
    assert (*depth_effect[:4], *depth_effect[-3:]) == (
        1,
        4,
        0.0,
        1 / 3,
        0.75,
        0.5,
        True,
    )
    assert sorted(scoring.shipped_model_audit(spark, data_dir).collect()) == [
        ("bot", "bot", 1, 1 / 3, 0.5),
        ("bot", "human", 1, 1 / 3, 0.75),
        ("bot", "unknown", 1, 1 / 3, None),
        *(("human", verdict, 0, None, None) for verdict in ("bot", "human", "unknown")),
    ]


def test_stop_words_in_language_detection_and_stem_sets(spark, tables):
    texts = ["A pony", "Le le, a THE", "été", None, "The ponies, pony: running thes"]
    data_dir = tables(posts=[make_post(i, text=text) for i, text in enumerate(texts)])
    detected_languages = sorted(
        languages.language_by_stop_words(spark, data_dir).collect()
    )
    assert [row[1:] for row in detected_languages] == [
        ("en", 1),
        ("fr", 3),
        (None, 0),
        (None, 0),
        ("en", 1),
    ]
    stems = index_by_key(posts.post_stem_sets(spark, data_dir), "post_id")
    assert (stems[3][2:], stems[4][2:]) == ((0, 0, []), (5, 1, ["pony", "run", "the"]))


def test_validation_counts_each_value_in_exactly_one_category(spark, tables):
    counts = [None, "", "12.0", "2147483648", "-1", "0"]
    dates = [
        "2024-01-01 23:59:59",
        "2024-01-02 00:00:00",
        "2023-02-29 00:00:00",
        *[None] * 3,
    ]
    rows = [
        make_training_row(i, listed_count=c, created_at=d)
        for i, (c, d) in enumerate(zip(counts, dates))
    ]
    report = index_by_key(
        validate_account_rows(spark, tables(account_rows=rows)), "column_name"
    )
    assert (report["listed_count"][1:], report["created_at"][1:]) == (
        (2, 2, 1, 1),
        (3, 1, 1, 1),
    )


def test_correlations_exclude_nulls_pairwise(spark, tables):
    values = [
        ("bot", "0", "4"),
        ("bot", "1", "2"),
        ("human", "2", "0"),
        ("human", None, "2"),
    ]
    columns = ("account_type", "follower_count", "friends_count")
    data_dir = tables(
        account_rows=[
            make_training_row(i, **dict(zip(columns, v))) for i, v in enumerate(values)
        ]
    )
    target_corr = index_by_key(
        exploration.target_correlation(spark, data_dir), "feature"
    )
    assert target_corr["follower_count"][1:] == pytest.approx((3, sqrt(3) / 2, 1))
    assert target_corr["friends_count"][1:] == pytest.approx((4, -1 / sqrt(2), 2))
    assert target_corr["age_days"][1:] == (4, None, 3)
    matrix = {
        row[:2]: row[2:]
        for row in exploration.correlation_matrix(spark, data_dir).collect()
    }
    assert matrix["friends_count", "follower_count"] == pytest.approx((3, -1))
    assert matrix["verified", "verified"] == (4, None)
