"""DDL schemas for the input tables. Schema inference is never used."""

from botsieve.domain import DATASET_COLUMNS

POSTS = """
    post_id bigint, account_id bigint, created_at timestamp_ntz, received_at timestamp_ntz,
    full_text string, lang string, retweeted_status_id bigint,
    entities struct<urls: array<string>, user_mentions: array<string>>
"""

ACCOUNT_PROFILES = """
    account_id bigint, fetched_at timestamp_ntz, lookup_error string, screen_name string,
    followers_count int, friends_count int, listed_count int, statuses_count int,
    geo_enabled boolean, verified boolean, has_extended_profile boolean,
    default_profile boolean, default_profile_image boolean,
    created_at timestamp_ntz, description string
"""

ACCOUNT_LABELS = "entry_no bigint, account_id bigint, account_type string"

LABEL_LINES = "line_no bigint, file_name string, raw_line binary"

TIMELINE_RESPONSES = """
    response_id bigint, account_id bigint, fetched_at timestamp_ntz, response_body string
"""

CHECK_REQUESTS = "request_id bigint, requested_at timestamp_ntz, typed_name string"

# Raw training file lines. All columns are strings except the line number and account id.
ACCOUNT_ROWS = "line_no bigint, id bigint, " + ", ".join(
    f"{name} string" for name in DATASET_COLUMNS if name != "id"
)

MODEL_SCORES = (
    "account_id bigint, model_name string, fold int, account_type string, score double"
)

STOP_WORDS = "word string, lang string"

STEM_RULES = """
    rule_no bigint, ending string, intact_only boolean, cut_length int, new_ending string,
    go_on boolean
"""

FOREST_NODES = """
    tree_no bigint, node_no bigint, feature string, threshold double, category string,
    human_share double
"""

TABLES = {
    "posts": POSTS,
    "account_profiles": ACCOUNT_PROFILES,
    "account_labels": ACCOUNT_LABELS,
    "label_lines": LABEL_LINES,
    "timeline_responses": TIMELINE_RESPONSES,
    "check_requests": CHECK_REQUESTS,
    "account_rows": ACCOUNT_ROWS,
    "model_scores": MODEL_SCORES,
    "stop_words": STOP_WORDS,
    "stem_rules": STEM_RULES,
    "forest_nodes": FOREST_NODES,
}
