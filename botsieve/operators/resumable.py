"""Batched dataset build that can be interrupted at any point and resumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.concurrency import map_concurrently
from botsieve.domain import TRAINING_TIMELINE_LIMIT
from botsieve.functions.lancaster import Lexicon
from botsieve.operators.accounts import (
    DATASET_SCHEMA,
    join_labels_to_features,
    build_feature_rows,
    get_labelled_profiles,
)
from botsieve.operators.keyed import narrow
from botsieve.operators.timeline import (
    clean_texts,
    keep_latest_posts,
    extract_post_facts,
    deduplicate_if_skewed,
)
from botsieve.storage.commits import Commit, CommitFolder
from botsieve.storage.folders import checkpoint


class ResumableDatasetBuild:
    """Build a dataset in batches, persisting all state in ``folder`` so any process can resume.

    The first step partitions the inputs into batches by account. This scans the posts once rather
    than once per batch, and gives every run the same input snapshot even if the sources change.
    """

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        self._spark = spark
        self._lexicon = lexicon
        self._inputs = CommitFolder(spark, f"{folder}/inputs")
        self._batches = CommitFolder(spark, f"{folder}/batches")

    def begin(
        self,
        labels: DataFrame,
        lookups: DataFrame,
        posts: DataFrame,
        n_batches: int,
        depth: int = TRAINING_TIMELINE_LIMIT,
    ) -> None:
        """Partition the inputs into batches, unless a previous run already did."""
        if self._inputs.numbers():
            return
        if n_batches < 1:
            raise ValueError("a build needs at least one batch")
        profiles = checkpoint(get_labelled_profiles(labels, lookups))
        facts = narrow(extract_post_facts(posts), profiles, "account_id")
        tables = {"labels": labels, "profiles": profiles, "facts": facts}
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        batch_no = F.pmod(F.xxhash64("account_id"), n_batches)
        with self._inputs.writing(
            batches=n_batches, depth=depth, schemas=schemas
        ) as path:

            def write_input(name: str) -> None:
                batched = tables[name].withColumn("batch_no", batch_no)
                batched.write.partitionBy("batch_no").parquet(f"{path}/{name}")

            map_concurrently(self._spark, write_input, tables)

    def pending(self) -> list[int]:
        """Return the batch numbers that have not been committed yet."""
        committed = set(self._batches.numbers())
        return [
            i
            for i in range(self._inputs.latest().notes["batches"])
            if i not in committed
        ]

    def run(self, max_batches: int | None = None) -> list[int]:
        """Build and commit pending batches, up to ``max_batches``, and return their numbers."""
        run_no = 1 + max(
            (commit.notes["run_no"] for commit in self._batches.all()), default=0
        )
        batches_to_run = self.pending()[:max_batches]
        for batch_no in batches_to_run:
            self._batches.commit(self.write_batch(batch_no, run_no))
        return batches_to_run

    def write_batch(self, batch_no: int, run_no: int) -> Commit:
        """Stage one batch. Its rows are not visible to readers until the result is committed."""
        inputs = self._inputs.latest()

        def read_input(name: str) -> DataFrame:
            schema = StructType.fromJson(inputs.notes["schemas"][name]).add(
                "batch_no", "long"
            )
            df = self._spark.read.schema(schema).parquet(f"{inputs.path}/{name}")
            return df.filter(F.col("batch_no") == batch_no).drop("batch_no")

        facts = read_input("facts")
        timeline = clean_texts(
            keep_latest_posts(
                deduplicate_if_skewed(facts, facts), inputs.notes["depth"]
            )
        )
        dataset = join_labels_to_features(
            read_input("labels"),
            build_feature_rows(read_input("profiles"), timeline, self._lexicon),
        )
        staged = self._batches.stage(batch_no, run_no=run_no)
        dataset.withColumn("run_no", F.lit(run_no)).write.parquet(staged.path)
        return staged

    def read(self) -> DataFrame:
        """Read the committed rows, each with the ``run_no`` that committed it."""
        reader = self._spark.read.schema(f"{DATASET_SCHEMA}, run_no int")
        return reader.parquet(*(commit.path for commit in self._batches.all()))
