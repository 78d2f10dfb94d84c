"""Score rows with a random forest stored as a node table, the format deployed to the site."""

from collections.abc import Callable, Iterator, Sequence
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import FLAGS, NUMBERS
from botsieve.functions.values import verdict
from botsieve.operators.training_rows import has_all_numbers
from botsieve.sources.tables import collect_bounded, read_table, require_columns

# Forest size is bounded by tree count and depth, regardless of data volume: 100 trees of depth 8
# have at most 51,100 nodes.
MAX_NODES = 2_000_000
# Number of (row, tree) pairs a task traverses at once; small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 15
_FEATURES = (*FLAGS, *NUMBERS)


class NodeForest:
    """A forest of heap-numbered trees, where node n has children 2n and 2n + 1.

    A row goes left if its numeric feature is at most the node's threshold, or if its flag equals
    the node's category, and right otherwise. If that child is missing, traversal stops and the
    node's ``human_share`` is the tree's prediction.
    """

    def __init__(self, nodes: DataFrame):
        rows = collect_bounded(nodes, MAX_NODES, "forest nodes")
        nodes_by_key = dict(
            sorted({(row.tree_no, row.node_no): row for row in rows}.items())
        )
        self.features = sorted({row.feature for row in rows} - {None})
        unknown = set(self.features) - {*NUMBERS, *FLAGS}
        if unknown:
            raise ValueError(
                f"the forest uses unknown features: {', '.join(sorted(unknown))}"
            )
        if not any(node_no == 1 for _, node_no in nodes_by_key):
            raise ValueError("the forest has no tree")
        flag_splits = {
            (row.feature, row.category) for row in rows if row.feature in FLAGS
        }
        self._flag_tests = sorted(
            split for split in flag_splits if split[1] is not None
        )
        self._arrays = nodes.sparkSession.sparkContext.broadcast(
            self._as_arrays(nodes_by_key)
        )
        self.base_share = fmean(
            row.human_share
            for (_, node_no), row in nodes_by_key.items()
            if node_no == 1
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_human`` (mean over trees) and ``verdict`` (unknown on a null numeric feature)."""
        require_columns(
            df.columns, sorted({*NUMBERS, *self.features}), "the table to score"
        )
        traverse = self._walker()

        @F.arrow_udf("double")
        def predict_batch(batch: pa.Array) -> pa.Array:
            scores = [
                shares[path[-1]].mean(axis=1) for path, shares, _ in traverse(batch)
            ]
            return pa.array(np.concatenate(scores))

        p_human = F.when(has_all_numbers(), predict_batch(self._inputs()))
        return df.withColumn("p_human", p_human).withColumn(
            "verdict", verdict(F.col("p_human"))
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Explode each scored row by ``feature``, adding ``contribution`` and ``base_share``.

        Each change in ``human_share`` along a decision path is attributed to the split feature.
        """
        traverse = self._walker()
        n_slots = len(_FEATURES) + 1

        @F.arrow_udf("array<double>")
        def compute_contributions(batch: pa.Array) -> pa.Array:
            chunks = []
            for path, shares, feature_indices in traverse(batch):
                path_nodes, (n_rows, n_trees) = np.stack(path), path[0].shape
                flat_indices = (
                    np.arange(n_rows)[:, None] * n_slots
                    + feature_indices[path_nodes[:-1]]
                )
                deltas = np.diff(shares[path_nodes], axis=0)
                chunks.append(
                    np.bincount(flat_indices.ravel(), deltas.ravel(), n_rows * n_slots)
                    / n_trees
                )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_slots
            return pa.ListArray.from_arrays(offsets, np.concatenate(chunks))

        contributions = F.slice(
            compute_contributions(self._inputs()), 1, len(_FEATURES)
        )
        by_feature = F.map_from_arrays(F.lit(list(_FEATURES)), contributions)
        # explode drops rows that cannot be scored. A filter would compute their inputs twice.
        return self.score(df).select(
            "*",
            F.lit(self.base_share).alias("base_share"),
            F.explode(F.when(has_all_numbers(), by_feature)).alias(
                "feature", "contribution"
            ),
        )

    def _inputs(self) -> Column:
        # Encode flag splits numerically: 0 if the flag matches, else 1, with a threshold of 0.
        flag_mismatches = (
            ~F.col(flag).eqNullSafe(category) for flag, category in self._flag_tests
        )
        values = (*map(F.col, NUMBERS), *flag_mismatches)
        return F.array(*(F.zeroifnull(value.cast("double")) for value in values))

    def _as_arrays(
        self, nodes_by_key: dict[tuple[int, int], Row]
    ) -> Sequence[np.ndarray]:
        """Return per-node arrays, root indices and max depth. Missing children are self-loops."""
        index_by_key = {key: i for i, key in enumerate(nodes_by_key)}
        inputs, thresholds = zip(*map(self._numeric_test, nodes_by_key.values()))
        children = [
            index_by_key.get((tree_no, 2 * node_no + side), i)
            for (tree_no, node_no), i in index_by_key.items()
            for side in (0, 1)
        ]
        shares = [node.human_share for node in nodes_by_key.values()]
        features = [
            (*_FEATURES, None).index(node.feature) for node in nodes_by_key.values()
        ]
        roots = [i for (_, node_no), i in index_by_key.items() if node_no == 1]
        depth = max(node_no for _, node_no in index_by_key).bit_length() - 1
        return list(
            map(
                np.array, (inputs, thresholds, children, shares, features, roots, depth)
            )
        )

    def _numeric_test(self, node: Row) -> tuple[int, float]:
        if node.feature in NUMBERS and node.threshold is not None:
            return NUMBERS.index(node.feature), node.threshold
        if node.feature in FLAGS and node.category is not None:
            return (
                len(NUMBERS) + self._flag_tests.index((node.feature, node.category)),
                0.0,
            )
        return 0, np.nan

    def _walker(self) -> Callable[[pa.Array], Iterator[tuple]]:
        """Return an executor-side function that traverses all trees for a batch, in row chunks.

        It yields node indices by depth, row and tree, plus the per-node share and feature arrays.
        """
        broadcast_arrays = self._arrays
        n_inputs = len(NUMBERS) + len(self._flag_tests)

        def traverse(batch: pa.Array) -> Iterator[tuple]:
            (
                input_indices,
                thresholds,
                children,
                shares,
                feature_indices,
                roots,
                depth,
            ) = broadcast_arrays.value
            values = batch.flatten().to_numpy()
            n_chunks = len(batch) * len(roots) // _TRAVERSAL_BATCH_SIZE + 1
            for row_offsets in np.array_split(
                np.arange(len(batch))[:, None] * n_inputs, n_chunks
            ):
                path = [nodes := np.tile(roots, (len(row_offsets), 1))]
                for _ in range(depth):
                    goes_left = (
                        values[row_offsets + input_indices[nodes]] <= thresholds[nodes]
                    )
                    path.append(nodes := children[2 * nodes + ~goes_left])
                yield path, shares, feature_indices

        return traverse


def read_site_forest(spark: SparkSession, data_dir: str) -> NodeForest:
    """Load the forest from the ``forest_nodes`` table."""
    return NodeForest(read_table(spark, data_dir, "forest_nodes"))
