"""Tests for the trained language detector."""

import pytest

from botsieve.plans.datasets import build_dataset_learned_language
from botsieve.plans.languages import learned_language_guess
from tests.rows import make_label_entry, make_post, make_profile
from tests.support import index_by_key

TRAINING_POSTS = [
    make_post(1, text="the red pony"),
    make_post(2, text="le poney rouge", lang="fr"),
]


def test_held_out_accuracy_exceeds_thresholds(spark, medium_dir):
    predictions_df = learned_language_guess(spark, medium_dir)
    held_out_pdf = (
        predictions_df.where("held_out AND lang IN ('en', 'es', 'fr', 'de', 'pt')")
        .dropna()
        .toPandas()
    )
    is_correct = held_out_pdf.lang == held_out_pdf.guess
    assert (
        len(held_out_pdf) > 1000
        and is_correct.mean() > 0.9
        and is_correct[held_out_pdf.lang != "en"].mean() > 0.7
    )


def test_training_excludes_unusable_tags_and_held_out_posts(spark, tables):
    eval_posts = [
        make_post(3, text="ROUGE!", lang="und"),
        make_post(4, text="pony", lang=None),
        make_post(5, text="rouge", lang="de"),
        make_post(6, text="42 _ 日本語", lang="ja"),
        make_post(7, text=None),
    ]
    predictions_df = learned_language_guess(
        spark, tables(posts=TRAINING_POSTS + eval_posts + eval_posts)
    )
    predictions = index_by_key(predictions_df, "post_id", "guess")
    assert [predictions[post_id] for post_id in range(1, 8)] == [
        "en",
        "fr",
        "fr",
        "en",
        "fr",
        None,
        None,
    ]


def test_raises_without_usable_language_tags(spark, tables):
    with pytest.raises(ValueError, match="language tag"):
        learned_language_guess(spark, tables(posts=[make_post(1, lang="und")]))


def test_learned_language_dataset_keeps_untagged_english_posts(spark, tables):
    posts = [
        *TRAINING_POSTS,
        make_post(3, text="red pony", lang=None),
        make_post(5, text="poney rouge"),
    ]
    data_dir = tables(
        account_labels=[make_label_entry(1, 1)],
        account_profiles=[make_profile(1)],
        posts=posts,
    )
    row = build_dataset_learned_language(spark, data_dir).first()
    assert row.tweet_text == "red pony the red pony"
