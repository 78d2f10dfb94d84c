"""Tests for feature vectors and word vectors."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from botsieve.functions.skip_gram import DIMENSIONS, init_vectors
from botsieve.models.preprocessing import TEXT, Preprocessing
from botsieve.models.text_vectors import TextVectors
from botsieve.models.word_vectors import WordVectors, fit_word_vectors
from botsieve.operators.tokens import TOKEN_COLUMNS, with_tokens
from botsieve.plans import features, texts, training
from botsieve.plans.training_file import prepare_training_table
from botsieve.sources.lexicon import read_english_stop_words
from tests.rows import TEST_ID, TRAIN_IDS, make_training_row
from tests.support import assert_same_rows, index_by_key, get_physical_plan

TRAIN_ID = TRAIN_IDS[0]


def compute_mean_vector(tokens: list[str], vectors: dict) -> np.ndarray:
    token_vectors = (np.array(vectors[token]) for token in tokens if token in vectors)
    return sum(token_vectors, np.zeros(DIMENSIONS)) / max(len(tokens), 1)


@pytest.fixture(scope="module")
def tokenized(spark, medium_dir):
    prepared_df = prepare_training_table(spark, medium_dir)
    return with_tokens(
        prepared_df, read_english_stop_words(spark, medium_dir)
    ).checkpoint()


@pytest.mark.parametrize("n_train", [0, 1])
def test_scaled_features_are_constant_with_fewer_than_two_train_rows(
    spark, tables, n_train
):
    rows = [
        make_training_row(TEST_ID, follower_count="99", account_type="human"),
        make_training_row(TRAIN_ID),
    ]
    data_dir = tables(account_rows=rows[: n_train + 1])
    standardized = index_by_key(
        features.standardized_features(spark, data_dir), "id", "features"
    )
    assert standardized[TEST_ID] == [0.0] * (14 + 5 * n_train)
    assert (
        index_by_key(features.minmax_features(spark, data_dir), "id")[TEST_ID].features
        == [0.5] * 14
    )
    assert (
        index_by_key(features.indexed_feature_vectors(spark, data_dir), "id")[
            TEST_ID
        ].label
        is None
    )


def test_high_cardinality_flag_raises_only_when_used(spark, tables, monkeypatch):
    data_dir = tables(
        account_rows=[
            make_training_row(account_id, verified=str(account_id))
            for account_id in (*TRAIN_IDS, TEST_ID)
        ]
    )
    monkeypatch.setattr("botsieve.models.preprocessing.MAX_FLAG_VALUES", 7)
    assert features.one_hot_feature_vectors(spark, data_dir).count() == 8
    monkeypatch.setattr("botsieve.models.preprocessing.MAX_FLAG_VALUES", 6)
    with pytest.raises(ValueError, match="verified has over 6 values"):
        features.one_hot_feature_vectors(spark, data_dir)
    assert training.text_tree_scores(spark, data_dir).count() == 1


def test_learns_vector_for_every_frequent_train_token(spark, medium_dir, tokenized):
    vector_rows = texts.word_vectors(spark, medium_dir).collect()
    train_rows = tokenized.filter("split = 'train'").collect()
    for text_field, column in TOKEN_COLUMNS.items():
        train_counts = Counter(token for row in train_rows for token in row[column])
        vocab_counts = {
            row.token: row.n_uses for row in vector_rows if row.text_field == text_field
        }
        assert vocab_counts == {
            token: count for token, count in train_counts.items() if count >= 5
        }
    vectors = np.array([row.vector for row in vector_rows])
    assert (
        vectors.shape[1] == DIMENSIONS
        and np.isfinite(vectors).all()
        and vectors.any(1).all()
    )

    for text_field, column in TOKEN_COLUMNS.items():
        field_rows = [row for row in vector_rows if row.text_field == text_field]
        token_to_index = {row.token: index for index, row in enumerate(field_rows)}
        unit_vectors = np.array([row.vector for row in field_rows])
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        similarities = unit_vectors @ unit_vectors.T
        bigrams = (
            pair
            for row in train_rows
            for pair in pairwise(map(token_to_index.get, row[column]))
        )
        bigram_similarities = [
            similarities[a, b] for a, b in bigrams if None not in (a, b) and a != b
        ]
        assert (
            np.mean(bigram_similarities)
            > similarities[np.triu_indices(len(field_rows), 1)].mean()
        )


def test_cooccurring_words_have_more_similar_vectors(spark):
    topics = [[f"{topic}{i}" for i in range(8)] for topic in "ab"]
    documents = enumerate([topic * 3 for topic in topics] * 200)
    df = spark.createDataFrame(documents, "id long, tokens array<string>")
    vectors = index_by_key(fit_word_vectors(df, "tokens").table, "token", "vector")
    assert np.dot(vectors["a1"], vectors["a2"]) > np.dot(vectors["a1"], vectors["b2"])


def test_all_shards_use_same_initial_vectors(spark):
    single_token_df = spark.range(40).selectExpr("id", "array('word') AS tokens")
    vector_row = fit_word_vectors(single_token_df, "tokens", seed=7).table.first()
    assert vector_row.n_uses == 40
    assert vector_row.vector == pytest.approx(init_vectors(["word"], 7)[0], abs=1e-6)


def test_text_vectors_are_means_of_saved_word_vectors(
    spark, medium_dir, tokenized, tmp_path
):
    result = texts.account_text_vectors(spark, medium_dir, str(tmp_path)).collect()
    saved_vectors = TextVectors.load(spark, f"{tmp_path}/text_vectors").vectors
    vectors = {
        field: index_by_key(saved_vectors[field].table, "token", "vector")
        for field in saved_vectors
    }
    accounts = index_by_key(tokenized, "id")
    assert len(result) == 2 * len(accounts)
    for row in result:
        tokens, field_vectors = (
            accounts[row.id][TOKEN_COLUMNS[row.text_field]],
            vectors[row.text_field],
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in field_vectors for token in tokens),
        )
        assert np.allclose(row.vector, compute_mean_vector(tokens, field_vectors))


def test_sharded_fit_is_independent_of_partitioning(
    tokenized, as_if_large, monkeypatch
):
    monkeypatch.setattr("botsieve.models.word_vectors.SHARD_TOKENS", 5000)
    input_dfs = tokenized, tokenized.repartition(5, "friends_count")
    expected_df, actual_df = (
        fit_word_vectors(df, "post_tokens").table for df in input_dfs
    )
    assert_same_rows(expected_df, actual_df, tolerance=0)


def test_large_vocabulary_cogroup_matches_broadcast_means(tokenized, monkeypatch):
    vectors = fit_word_vectors(tokenized, "post_tokens")
    tokens_df = tokenized["id", "post_tokens"]
    broadcast_df = vectors.average(tokens_df, "post_tokens", "mean")
    monkeypatch.setattr("botsieve.models.word_vectors.BROADCAST_TOKENS", 100)
    monkeypatch.setattr("botsieve.models.word_vectors.BLOCK_TOKENS", 5000)
    cogrouped_df = WordVectors(vectors.table).average(tokens_df, "post_tokens", "mean")
    assert "CoGroups" in get_physical_plan(cogrouped_df)
    assert_same_rows(
        cogrouped_df.select("id", "mean.*"), broadcast_df.select("id", "mean.*"), 1e-12
    )


def test_texts_without_frequent_tokens_produce_zero_vectors(spark, tables):
    data_dir = tables(
        account_rows=[
            make_training_row(TRAIN_ID),
            make_training_row(TEST_ID, description=None),
        ]
    )
    assert texts.word_vectors(spark, data_dir).isEmpty()
    rows = texts.account_text_vectors(spark, data_dir).collect()
    assert [(row.n_known, row.vector) for row in rows] == [(0, [0.0] * DIMENSIONS)] * 4


def test_combined_vectors_are_standardized_and_saved(spark, odd_dir, tmp_path):
    combined_df = features.combined_feature_vectors(spark, odd_dir, str(tmp_path))
    numeric_df = combined_df.selectExpr("id", "split", "numeric_features AS features")
    assert_same_rows(numeric_df, features.standardized_features(spark, odd_dir))

    train_rows = spark.read.parquet(f"{tmp_path}/features/split=train").collect()
    feature_matrix = np.array([row.text_features for row in train_rows])
    assert feature_matrix.shape[1] == 2 * DIMENSIONS
    assert np.allclose(feature_matrix.mean(0), 0) and np.allclose(
        feature_matrix.std(0, ddof=1), 1
    )

    saved_preprocessing = Preprocessing.load(spark, f"{tmp_path}/preprocessing")
    transformed_df = saved_preprocessing.transform(
        prepare_training_table(spark, odd_dir)
    )
    assert_same_rows(
        transformed_df.select("id", vector_to_array(TEXT).alias(TEXT)),
        combined_df["id", TEXT],
    )
