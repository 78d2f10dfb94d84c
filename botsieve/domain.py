"""Constants and defaults shared by all jobs: labels, feature columns and timeline limits."""

from datetime import date, datetime

LABEL = "account_type"
BOT = "bot"
HUMAN = "human"
UNKNOWN = "unknown"
# Ordered by class index. Every model predicts the probability of class 1 (human).
LABELS = (BOT, HUMAN)
HUMAN_THRESHOLD = 0.5

ENGLISH = "en"
UNDETERMINED = "und"

COUNTS = ("follower_count", "friends_count", "listed_count", "statuses_count")
SHARES = ("retweets", "with_url", "with_mention")
RATES = (*SHARES, "avg_cosine")
# The order of NUMBERS, FLAGS and TEXTS matches the feature vector layout.
NUMBERS = (*COUNTS, *SHARES, "age_days", "avg_cosine")
FLAGS = (
    "geo_enabled",
    "verified",
    "has_extended_profile",
    "default_profile",
    "default_profile_image",
)
FLAG_VALUES = ("True", "False")
TEXTS = ("description", "tweet_text")

# The header of the training file.
DATASET_COLUMNS = (
    "id",
    "account_type",
    "screen_name",
    "follower_count",
    "friends_count",
    "listed_count",
    "statuses_count",
    "geo_enabled",
    "verified",
    "created_at",
    "has_extended_profile",
    "default_profile",
    "default_profile_image",
    "retweets",
    "with_url",
    "with_mention",
    "avg_cosine",
    "description",
    "tweet_text",
)

# Maximum number of most recent posts read per account for training and for online checks.
TRAINING_TIMELINE_LIMIT = 130
ONLINE_TIMELINE_LIMIT = 200

# Account age uses a fixed date instead of the current date, so that runs are reproducible.
AS_OF = date(2024, 1, 1)
# Incremental jobs treat records that arrived before the cutoff as stored, and the rest as new.
CUTOFF = datetime(2023, 12, 1)

TRAIN = "train"
TEST = "test"
TRAIN_PERCENT = 80
FOLDS = 5
SEED = 42
