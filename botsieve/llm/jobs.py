"""Corpus job entry points. Each applies one operator to a full table in the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.bpe import encode
from botsieve.llm.corpus import read_corpus_table
from botsieve.llm.decontamination import MIN_COVERAGE, flag_contaminated
from botsieve.llm.jaccard_join import cluster_near_duplicates
from botsieve.llm.licenses import scan_licenses
from botsieve.llm.minhash import SimilarityConfig
from botsieve.llm.personal_data import PII_KINDS, personal_spans
from botsieve.llm.quality import MIN_SCORE, is_held_out, score_quality
from botsieve.llm.segments import tokenizer_path
from botsieve.llm.token_counts import count_tokens
from botsieve.llm.token_files import read_token_files, write_token_files
from botsieve.llm.vector_search import build_index, quantize, search_index
from botsieve.llm.warc_reader import read_warc
from botsieve.llm.warc_writer import archived_pages, write_warc
from botsieve.storage.folders import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score all documents with a model trained on positive labels outside the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).select(
        "key.doc_id",
        is_held_out(F.col("key.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = SimilarityConfig.threshold
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count its similar documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(threshold))


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Flag documents that contain most of a benchmark item, regardless of passage order."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items, min_coverage=min_coverage)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    spans_df = personal_spans(read_corpus_table(spark, data_dir, "documents"))
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes."""
    scan_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scan_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbours of each embedding whose id is a multiple of ``every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = quantize(embeddings.filter(F.col("vec_id") % every == 0))
    return search_index(build_index(quantize(embeddings)), queries, k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file or tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode(
        docs, tokenizer_file or tokenizer_path(WORD_TOKENIZER), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to ``tokens`` as compressed token ids, then read back a summary."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, tokenizer_file or tokenizer_path(BYTE_TOKENIZER), end_id
    )
    tokens_df = read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``warc`` as WARC files, then read back the archived pages."""
    folder = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    return archived_pages(read_warc(spark, folder))
