"""Tests for feature attribution, drift, amplification, backfills and AUC margins on hand-computed cases."""

from datetime import date
from random import Random

import numpy as np
import pytest

from botsieve.plans import monitoring, sql
from botsieve.plans.evaluation import best_model_margins
from botsieve.plans.scoring import score_current_accounts
from tests.rows import TRAIN_IDS, day, make_training_row, node, make_post, make_profile
from tests.support import assert_same_rows, index_by_key, run_sql

# Classifies accounts with more than ten followers as human.
DECISION_STUMP = [
    node(0, 1, 0.5, "follower_count", threshold=10.0),
    node(0, 2, 0.2),
    node(0, 3, 0.9),
]


def test_attributes_each_score_change_to_split_feature(spark, tables):
    deep_tree = [
        node(1, 1, 0.4, "verified", category="True"),
        node(1, 3, 0.3, "follower_count", threshold=5.0),
        node(1, 7, 0.35, None),
        node(1, 15, 0.95),
    ]
    profiles = [make_profile(1, verified=None), make_profile(2, listed_count=None)]
    data_dir = tables(
        account_profiles=profiles, forest_nodes=DECISION_STUMP + deep_tree
    )
    rows = index_by_key(monitoring.explain_site_verdicts(spark, data_dir), "feature")
    contributions = {
        name: row.contribution for name, row in rows.items() if row.contribution != 0
    }
    assert len(rows) == 14
    assert contributions == pytest.approx(
        {"verified": -0.1 / 2, "follower_count": (-0.3 + 0.05) / 2}
    )
    assert rows["verified"][3:] == pytest.approx((0.45, (0.2 + 0.95) / 2))


def test_baseline_plus_contributions_equals_score(spark, small_dir):
    explanations_df = monitoring.explain_site_verdicts(spark, small_dir)
    totals = (
        explanations_df.groupBy("account_id", "base_share")
        .sum("contribution")
        .collect()
    )
    scored_df = score_current_accounts(spark, small_dir).dropna(subset="p_human")
    expected = index_by_key(scored_df, "account_id", "p_human")
    assert {
        account_id: baseline + contribution
        for account_id, baseline, contribution in totals
    } == pytest.approx(expected)


def test_drift_handles_ties_and_excludes_nulls(spark, tables):
    values = zip(TRAIN_IDS, ["1", "2", "2", "9"], ["True", "TRUE", "False", None])
    training_rows = [
        make_training_row(account_id, follower_count=count, verified=flag)
        for account_id, count, flag in values
    ]
    counts = enumerate([2, 5, 5, None])
    profiles = [
        make_profile(account_id, followers_count=count, geo_enabled=None)
        for account_id, count in counts
    ]
    data_dir = tables(account_rows=training_rows, account_profiles=profiles)
    drift = index_by_key(monitoring.feature_drift(spark, data_dir), "feature")
    assert drift["follower_count"][1:] == pytest.approx((4, 0, 3, 1, 3 / 4 - 1 / 3))
    assert drift["verified"][1:] == pytest.approx((3, 1, 4, 0, 2 / 3))
    assert drift["geo_enabled"][1:] == (4, 0, 0, 4, None)
    assert (drift["friends_count"].distance, drift["retweets"].distance) == (0, 1)
    empty_input_result = monitoring.feature_drift(spark, tables()).collect()
    assert [row[1:] for row in empty_input_result] == [(0, 0, 0, 0, None)] * 14


def test_attributes_reposts_to_direct_parent_author(spark, tables):
    reposts = [(2, 2, 1), (2, 2, 1), (3, 2, 1), (4, 3, 1), (5, 9, 1)]
    reposts += [(6, 1, 1), (7, 9, 2), (8, 3, 99)]
    posts = [
        make_post(1, 1),
        *(
            make_post(post_id, account_id, retweeted_status_id=parent_id)
            for post_id, account_id, parent_id in reposts
        ),
    ]
    profiles = [make_profile(2), make_profile(3, followers_count=99)]
    data_dir = tables(
        posts=posts, account_profiles=profiles, forest_nodes=DECISION_STUMP
    )
    assert sorted(monitoring.bot_amplification(spark, data_dir).collect()) == [
        (1, "unknown", 4, 2, 1, 1, 3, 1, 2 / 3),
        (2, "bot", 1, 0, 0, 1, 1, 0, None),
    ]


def test_amplification_matches_reference_sql(spark, small_dir):
    expected = run_sql(sql.load_statement("reposts_by_verdict"), small_dir)
    assert_same_rows(monitoring.bot_amplification(spark, small_dir), expected)


def test_snapshot_backfill_is_point_in_time_correct_and_rerunnable(
    spark, tables, tmp_path
):
    def run_backfill(
        profiles: list[dict], start_month: int, end_month: int
    ) -> dict[int, tuple]:
        arrival_times = {1: day(1), 2: day(31), 3: day(31), 4: day(100)}
        posts = [
            make_post(post_id, text=f"pony {post_id}", received_at=ts)
            for post_id, ts in arrival_times.items()
        ] * 2
        data_dir = tables(
            account_profiles=profiles, posts=posts, forest_nodes=DECISION_STUMP
        )
        date_range = date(2023, start_month, 1), date(2023, end_month, 1)
        history_df = monitoring.backfill_verdict_history(
            spark, data_dir, str(tmp_path), *date_range, depth=2
        )
        return {
            snapshot_date.month: (
                row.age_days,
                row.n_posts,
                row.verdict,
                row.previous_verdict,
            )
            for snapshot_date, row in index_by_key(history_df, "snapshot_date").items()
        }

    lookups = [make_profile(1, 30), make_profile(1, 31, followers_count=99)]
    lookups += [make_profile(1, 60, lookup_error="suspended"), make_profile(1, 95)]
    assert run_backfill(lookups, 1, 5) == {
        2: (131, 1, "bot", None),
        3: (159, 2, "human", "bot"),
        5: (220, 2, "bot", None),
    }
    assert run_backfill(lookups[:2], 4, 4) == {
        2: (131, 1, "bot", None),
        3: (159, 2, "human", "bot"),
        4: (190, 2, "human", "human"),
        5: (220, 2, "bot", "human"),
    }


def test_auc_margins_match_pairwise_computation(spark, tables):
    rng, is_human = Random(1), np.arange(40) % 3 == 0
    scores = {
        "strong": np.array([rng.randint(0, 6) / 10 for _ in is_human]) + 0.4 * is_human,
        "weak": np.array([rng.randint(0, 3) / 3 for _ in is_human]),
    }
    labels = np.where(is_human, "human", "bot").tolist()
    score_keys = [("strong", i) for i in range(35)] + [
        ("weak", i) for i in range(5, 40)
    ] * 2
    rows = [(name, i, labels[i], scores[name][i]) for name, i in score_keys]
    rows += [
        ("one_label", 1, "bot", 0.5),
        ("one_label", 0, "bot", 0.5),
        ("broken", 1, "bot", None),
    ]
    columns = ("model_name", "account_id", "account_type", "score")
    data_dir = tables(model_scores=[dict(zip(columns, row), fold=0) for row in rows])
    margins = index_by_key(best_model_margins(spark, data_dir), "model_name")

    human_mask = is_human[5:35]
    strong, weak = (
        (
            np.sign(
                np.subtract.outer(
                    model_scores[5:35][human_mask], model_scores[5:35][~human_mask]
                )
            )
            + 1
        )
        / 2
        for model_scores in scores.values()
    )
    mean_diffs = [(strong - weak).mean(axis) for axis in (0, 1)]
    std_error = np.sqrt(sum(diffs.var(ddof=1) / len(diffs) for diffs in mean_diffs))
    assert margins["weak"][1:] == pytest.approx(
        ("strong", 10, 20, strong.mean(), weak.mean(), std_error)
    )
    assert margins["one_label"][2:] == (0, 1, None, None, None)
    assert margins["broken"][2:] == (0, 0, None, None, None)
    assert best_model_margins(spark, tables()).isEmpty()
