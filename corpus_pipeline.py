"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, redact, encode.

Each stage consumes the previous stage's output. All but the last preserve the input schema. See
the operator modules for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.bpe import encode
from botsieve.llm.corpus import read_corpus_table, anti_join_by_key
from botsieve.llm.decontamination import drop_contaminated
from botsieve.llm.jaccard_join import drop_near_duplicates
from botsieve.llm.jobs import WORD_TOKENIZER
from botsieve.llm.personal_data import redact
from botsieve.llm.quality import MIN_SCORE, score_quality
from botsieve.llm.segments import tokenizer_path
from botsieve.sources.tables import write_table
from botsieve.storage.folders import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    scores = score_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return anti_join_by_key(docs, scores.filter(F.col("score") < MIN_SCORE))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain most of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute ``n_chars`` if present."""
    redacted = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``decoded`` text and token count."""
    encoded = encode(docs, tokenizer_path(WORD_TOKENIZER), with_decoded=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet under its name."""
    output_root = resolve_output_folder(
        spark, output_dir, new=[name for name, _ in STAGES]
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
