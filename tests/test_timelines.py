"""Tests for timelines, rates and post similarity against hand-computed and brute-force results."""

import math
from itertools import combinations, permutations
from random import Random

import pytest

from botsieve.functions.lancaster import lancaster_stem
from botsieve.plans import posts as jobs
from tests.rows import LEXICON, STEM_RULES, day, make_post
from tests.support import index_by_key

WORDS = "the a red green blue pony ponies run runs running".split()


def cosine_similarity(a: str, b: str) -> float:
    left, right = (
        {
            lancaster_stem(word, STEM_RULES)[0]
            for word in set(text.split()) - LEXICON.stop_words
        }
        for text in (a, b)
    )
    return (
        len(left & right) / math.sqrt(len(left) * len(right)) if left and right else 0.0
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, dict[int, str]]:
    """Return cleaned texts keyed by account ID and post ID, including many duplicate or empty ones."""
    rng = Random(3)
    return {
        account_id: {
            account_id * 100 + i: " ".join(rng.choices(WORDS, k=rng.randrange(4)))
            for i in range(rng.randrange(1, 25))
        }
        for account_id in range(40)
    }


@pytest.fixture
def posts_dir(tables, texts) -> str:
    rows = [
        make_post(post_id, account_id, text)
        for account_id, post_texts in texts.items()
        for post_id, text in post_texts.items()
    ]
    return tables(posts=rows + rows[::3])


def test_latest_posts_deduplicates_and_ranks_by_time_then_id(spark, tables):
    rows = [
        make_post(9, created_at=day(1)),
        make_post(1, created_at=day(2)),
        make_post(2, created_at=day(2)),
    ]
    timeline_df = jobs.latest_posts(spark, tables(posts=rows + rows[2:] * 5), depth=2)
    assert index_by_key(timeline_df, "post_id", "recency") == {2: 1, 1: 2}


@pytest.mark.parametrize(
    ("count_all", "shares"), [(False, (0.25, 0.5, 0.25)), (True, (0.25, 0.75, 0.5))]
)
def test_rates_include_non_english_links_only_with_count_all(
    spark, tables, count_all, shares
):
    url_and_mention = {"urls": ["u"], "user_mentions": ["m"]}
    rows = [
        make_post(1, retweeted_status_id=7, lang=None, entities={"urls": ["u"]}),
        make_post(2, entities=url_and_mention),
        make_post(3, lang="fr", entities=url_and_mention),
        make_post(4, entities=None),
    ]
    rates = jobs.timeline_rates(spark, tables(posts=rows), count_all=count_all).first()
    assert tuple(rates) == (1, 4, *shares)


@pytest.mark.parametrize(
    "job", [jobs.avg_post_similarity, jobs.lifetime_post_similarity]
)
def test_similarity_of_known_cases(spark, tables, job):
    cases = {
        1: ["red green", "red green", "red blue", ""],
        2: ["red green", "red  green"],
        3: ["red green blue", "red green blue", "pony run"],
        4: ["red", "RED"],
        5: [None],
    }
    pairs = [
        (account_id, text)
        for account_id, post_texts in cases.items()
        for text in post_texts
    ]
    rows = [
        make_post(post_id, account_id, text)
        for post_id, (account_id, text) in enumerate(pairs)
    ]
    result = index_by_key(job(spark, tables(posts=rows)), "account_id")
    assert {account_id: row.n_pairs for account_id, row in result.items()} == {
        1: 10,
        2: 2,
        3: 4,
        4: 0,
        5: 0,
    }
    assert [result[account_id].avg_cosine for account_id in (1, 2)] == pytest.approx(
        [0.2, 1.0]
    )
    assert [result[account_id].avg_cosine for account_id in (3, 4, 5)] == [
        0.0,
        0.0,
        0.0,
    ]


@pytest.mark.parametrize(
    "job", [jobs.avg_post_similarity, jobs.lifetime_post_similarity]
)
def test_similarity_matches_pairwise_mean(spark, configure, posts_dir, texts, job):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    result = index_by_key(job(spark, posts_dir), "account_id")
    for account_id, post_texts in texts.items():
        cosines = [
            cosine_similarity(a, b)
            for a, b in permutations(post_texts.values(), 2)
            if a != b
        ]
        assert result[account_id].n_pairs == len(cosines)
        assert result[account_id].avg_cosine == pytest.approx(
            sum(cosines) / max(len(cosines), 1)
        )


def test_similarity_is_identical_across_arrow_batch_sizes(spark, configure, posts_dir):
    baseline = index_by_key(jobs.avg_post_similarity(spark, posts_dir), "account_id")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert (
        index_by_key(jobs.avg_post_similarity(spark, posts_dir), "account_id")
        == baseline
    )


def test_most_similar_pairs_match_brute_force_top_k(spark, configure, posts_dir, texts):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = sorted(jobs.similar_post_pairs(spark, posts_dir, pairs=4).collect())
    expected = []
    for post_texts in texts.values():
        pairs = [
            (-round(cosine_similarity(post_texts[a], post_texts[b]), 12), a, b)
            for a, b in combinations(post_texts, 2)
        ]
        expected += [
            (a, b)
            for neg_similarity, a, b in sorted(pairs)
            if neg_similarity and post_texts[a] != post_texts[b]
        ][:4]
    assert [(row.post_a, row.post_b) for row in actual] == expected


def test_lifetime_similarity_scales_without_materializing_pairs(spark, tables):
    n_posts = 100_000
    rows = [make_post(i, text=f"red w{i}") for i in range(n_posts)]
    result = jobs.lifetime_post_similarity(spark, tables(posts=rows)).first()
    assert result.n_pairs == n_posts * (n_posts - 1)
    assert result.avg_cosine == pytest.approx(0.5)
