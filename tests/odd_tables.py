"""A small crawl dataset of mostly edge cases. All rows, including malformed ones, are synthetic."""

import json
from datetime import datetime
from random import Random

from botsieve.domain import COUNTS, FLAGS, RATES
from tests.rows import (
    day,
    make_label_entry,
    make_training_row,
    node,
    make_post,
    make_profile,
    make_check_request,
)

MAX_BIGINT_ID = 2**63 - 1
ACCOUNT_IDS = [*range(1, 12), -5, MAX_BIGINT_ID]
# This local time does not exist in New York: it falls in the daylight saving time gap.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 0, 250_000)

TEXT_FRAGMENTS = [
    *"the a le this ponies pony Running runs glass red green RED snake_case 42 it's".split(),
    *"https://made.up/A?b=1 htt://x HTTP://LOUD http httpd www wwwx wwwhttpx awwwxhttpy".split(),
    *'@Zed @ me@mail.made été naïve 😀 ht😀tps 日本語 ½ !!! , "quoted" back\\slash'.split(),
    *[" ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\x1c", "\x7f", "\xa0", " "],
]

LABEL_LINES = {
    b"7,bot": ("7", 7, "bot", "ok"),
    b"7,human\r": ("7", 7, "human", "ok"),
    b' 008 ," bot ",more,"a,""b"""': ("008", 8, "bot", "ok"),
    b'"1","human"': ("1", 1, "human", "ok"),
    b"9223372036854775807,bot": ("9223372036854775807", MAX_BIGINT_ID, "bot", "ok"),
    b"500,bot": ("500", 500, "bot", "ok"),
    b"7,bot\r\r": ("7", 7, "bot\r", "bad_label"),
    b"7,bot\x85": ("7", 7, "bot\x85", "bad_label"),
    b"7,rob\xf4": ("7", 7, "robô", "bad_label"),
    b'7,"b""o,t"': ("7", 7, 'b"o,t', "bad_label"),
    b"7": ("7", 7, None, "bad_label"),
    b"9223372036854775808,bot": ("9223372036854775808", None, "bot", "bad_id"),
    b"0,bot": ("0", None, "bot", "bad_id"),
    b"+7,bot": ("+7", None, "bot", "bad_id"),
    b"7\t,bot": ("7\t", None, "bot", "bad_id"),
    b"\xef\xbb\xbf7,bot": ("ï»¿7", None, "bot", "bad_id"),
    b"7;bot": ("7;bot", None, None, "bad_id"),
    b",": (None, None, None, "bad_id"),
    b'""': (None, None, None, "bad_id"),
    b'7,"bot': (None, None, None, "bad_quotes"),
    b'7, "bot"': (None, None, None, "bad_quotes"),
    b'7,bot,5" tall': (None, None, None, "bad_quotes"),
    b'"7"x,bot': (None, None, None, "bad_quotes"),
    b"  \r": (None, None, None, "empty"),
    b"": (None, None, None, "empty"),
    None: (None, None, None, "empty"),
}

POLL_TIME = "Sun Nov 05 20:34:03 +0000 2023"
POLLED_ITEMS = [
    {
        "id": 1,
        "created_at": POLL_TIME,
        "full_text": "edited é😀",
        "lang": "fr",
        "extra": [1],
    },
    None,
    "text",
    [{"id": 2, "created_at": POLL_TIME}],
    *(
        {"id": invalid_id, "created_at": POLL_TIME}
        for invalid_id in ["3", 3.0, 2**63, True, None]
    ),
    *(
        {"id": 4, "created_at": invalid_timestamp}
        for invalid_timestamp in [
            "Thu Feb 30 10:00:00 +0000 2023",
            "Sun Nov 05 24:00:00 +0000 2023",
            "today",
            5,
        ]
    ),
    {
        "id": -5,
        "created_at": "Sun Mar 12 01:00:00 -0130 2023",
        "full_text": 7,
        "lang": ["en"],
    },
    {
        "id": 2,
        "created_at": POLL_TIME,
        "retweeted_status": {"id": "9"},
        "entities": "none",
    },
    {
        "id": MAX_BIGINT_ID,
        "created_at": POLL_TIME,
        "retweeted_status": {"id": 9},
        "entities": {
            "urls": [{"url": "b"}, {}, {"url": 1}, None, "c", {"url": "a"}],
            "user_mentions": {"screen_name": "no list"},
        },
    },
]
_SINGLE_POST_JSON = json.dumps(POLLED_ITEMS[:1])
INVALID_RESPONSE_BODIES = {
    None: "empty_body",
    "": "empty_body",
    "<html>": "invalid_json",
    _SINGLE_POST_JSON[:-1]: "invalid_json",
    _SINGLE_POST_JSON + " and more": "invalid_json",
    _SINGLE_POST_JSON + "," + _SINGLE_POST_JSON: "invalid_json",
    _SINGLE_POST_JSON.replace('"', "'"): "invalid_json",
    _SINGLE_POST_JSON[1:-1]: "not_an_array",
    json.dumps(_SINGLE_POST_JSON): "not_an_array",
}


def generate_edge_case_text(rng: Random) -> str | None:
    """Generate a short, nullable text from edge-case fragments, some joined without a space."""
    fragments = rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))
    text = "".join(fragment + rng.choice(["", " ", " ", " "]) for fragment in fragments)
    return rng.choice([text] * 8 + [None, "the red ponies", "the  red ponies"])


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table that grows with data volume, plus a forest model."""
    rng = Random(seed)
    bodies = [
        json.dumps(POLLED_ITEMS),
        " [ ] ",
        *INVALID_RESPONSE_BODIES,
        _SINGLE_POST_JSON.replace("edited", "later"),
    ]
    names = [
        "user1",
        " @USER2\t",
        "@@user3",
        "twin",
        "É",
        "é",
        "",
        "@",
        None,
        "user9",
        "user11",
    ]
    labels = ["bot", "human"] * 3 + ["Bot", " bot", "", None]
    return {
        "posts": _add_duplicates(
            rng, [_generate_post(rng, post_id) for post_id in range(900)]
        ),
        "account_profiles": _add_duplicates(rng, _generate_profile_lookups(rng)),
        "account_labels": [
            make_label_entry(
                entry_no, rng.choice([*ACCOUNT_IDS, None, 404]), rng.choice(labels)
            )
            for entry_no in range(40)
        ],
        "label_lines": [
            {"line_no": line_no, "file_name": "made_up.csv", "raw_line": raw_line}
            for line_no, raw_line in enumerate(LABEL_LINES)
        ],
        "timeline_responses": [
            {
                "response_id": i,
                "account_id": 3,
                "fetched_at": day(320),
                "response_body": body,
            }
            for i, body in enumerate(bodies)
        ],
        "check_requests": _add_duplicates(
            rng,
            [
                make_check_request(i, rng.choice(names), rng.randrange(370))
                for i in range(120)
            ],
        ),
        "account_rows": [
            _generate_training_row(rng, i, rng.choice(labels)) for i in range(300)
        ],
        "model_scores": _add_duplicates(rng, _generate_scores(rng, labels)),
        "forest_nodes": _FOREST,
    }


# Tree 1 is missing a left child, tree 2 is missing a feature and a threshold, tree 3 is root-only.
_FOREST = [
    node(0, 1, 0.5, "verified", category="True"),
    node(0, 2, 0.95),
    node(0, 3, 0.4, "avg_cosine", threshold=0.0712),
    node(0, 6, 0.8),
    node(0, 7, 0.1),
    node(1, 1, 0.31, "follower_count", threshold=10.0),
    node(1, 3, 0.72),
    node(2, 1, 0.5, threshold=1.0),
    node(2, 2, 0.0),
    node(2, 3, 0.5, "age_days"),
    node(2, 6, 0.0),
    node(2, 7, 0.61),
    node(3, 1, 0.43),
]


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _generate_post(rng: Random, post_id: int) -> dict:
    entity_lists = [None, [], [], ["x"], [None]]
    entities = {
        "urls": rng.choice(entity_lists),
        "user_mentions": rng.choice(entity_lists),
    }
    created_day = rng.randrange(365)
    return make_post(
        post_id,
        rng.choice([1] * 10 + [2] * 5 + ACCOUNT_IDS[3:] + [77]),
        generate_edge_case_text(rng),
        created_at=day(created_day),
        received_at=day(created_day + rng.choice([0, 0, 30])),
        lang=rng.choice(["en"] * 5 + ["fr", "EN", "und", None]),
        retweeted_status_id=rng.choice([None, None, None, 0]),
        entities=rng.choice([entities] * 5 + [None]),
    )


def _generate_profile_lookups(rng: Random) -> list[dict]:
    lookups = [
        make_profile(
            account_id,
            fetched_day,
            lookup_error=rng.choice([None] * 4 + ["suspended", ""]),
            followers_count=rng.choice([None, -1, 10, 10, 11, 2**31 - 1]),
            created_at=rng.choice(
                [None, DST_GAP_TIMESTAMP, day(365.9), day(400), day(-0.1)]
            ),
            description=generate_edge_case_text(rng),
            **{flag: rng.choice([True, False, None]) for flag in FLAGS},
        )
        for account_id in ACCOUNT_IDS
        for fetched_day in rng.sample(range(0, 360, 12), rng.randrange(1, 4))
    ]
    latest_names = {
        1: "User1",
        2: "User2",
        3: "@User3",
        4: "Twin",
        5: "TWIN",
        6: "É",
        7: "",
        8: None,
    }
    success_then_failure = [
        make_profile(9, 333),
        make_profile(9, 361, lookup_error="not_found"),
    ]
    return (
        lookups
        + success_then_failure
        + [
            make_profile(account_id, 361, screen_name=name)
            for account_id, name in latest_names.items()
        ]
    )


def _generate_training_row(rng: Random, line_no: int, label: str | None) -> dict:
    def sample_value(typical: str, edge_cases: list[str]) -> str | None:
        return (
            typical if rng.random() < 0.9 else rng.choice([*edge_cases, "", " ", None])
        )

    counts = [
        " 7 ",
        "+0",
        "-1",
        "007",
        "2147483647",
        "2147483648",
        "12.0",
        "1,204",
        "7\n",
        "٣",
    ]
    rates = [
        "0",
        ".5",
        "1.",
        "-0",
        "7.5e-05",
        "2E+0",
        "1e999",
        "nan",
        "inf",
        "0,25",
        "1d",
        "0x1p1",
    ]
    dates = [
        *[
            "2023-03-12 02:30:00",
            "2024-01-01 23:59:59",
            "2024-01-02 00:00:00",
            "2020-01-01",
        ],
        *[
            "2019-02-29 10:00:00",
            "2020-1-1 10:00:00",
            "2020-01-01T10:00:00",
            "2020-01-01 24:00:00",
        ],
        *["1500-01-01 00:00:00", "0000-00-00 00:00:00", "2020-01-01 10:00:60"],
    ]
    return make_training_row(
        line_no,
        id=rng.choice([line_no] * 4 + [5, -5, MAX_BIGINT_ID]),
        account_type=label,
        created_at=sample_value(str(day(-line_no)), dates),
        description=generate_edge_case_text(rng),
        tweet_text=generate_edge_case_text(rng),
        **{name: sample_value(str(rng.randrange(20)), counts) for name in COUNTS[:3]},
        **{name: sample_value(str(rng.randrange(9) / 8), rates) for name in RATES[1:]},
        **{
            name: sample_value(rng.choice(["True", "False"]), ["TRUE", "é"])
            for name in FLAGS[:3]
        },
        default_profile=None,
    )


def _generate_scores(rng: Random, labels: list[str | None]) -> list[dict]:
    samplers_by_model = {
        "smooth": lambda: (rng.choice(labels), rng.random()),
        "coarse": lambda: (rng.choice(labels), rng.choice([0.0, 0.5, 1.0, 1.5, None])),
        "constant": lambda: (rng.choice(labels), 0.25),
        "Constant": lambda: (rng.choice(labels), 0.75),
        "only_bots": lambda: ("bot", rng.random()),
        "only_humans": lambda: ("human", rng.random()),
        "broken": lambda: ("bot", rng.choice([float("nan"), -1.0, float("inf")])),
    }
    return [
        {"account_id": account_id, "model_name": model_name, "fold": account_id % 5}
        | dict(zip(["account_type", "score"], sampler()))
        for model_name, sampler in samplers_by_model.items()
        for account_id in range(60)
    ]
