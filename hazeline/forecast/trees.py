"""Fitting MLlib's regression forests and boosted trees on large training sets.

MLlib caches several objects per example and visits them one by one for every tree level. Here the examples are
cached as blocks, with one byte per feature. Each level is one Spark job that sums histograms over all blocks, and
only those sums reach the driver. The result is an ordinary MLlib model with the estimator's settings.

A tree draws its examples by a hash of their keys. So they need no sorting, and their layout changes only roundings.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from operator import add

import numpy as np
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from hazeline.forecast import blocks
from hazeline.forecast.encoding import with_target_encoding
from hazeline.operators.joins import SaltedRows
from hazeline.scratch import materialize, scratch_folder, scratch_scope, shared_root
from hazeline.session import create_small_dataframe, task_setting
from hazeline.sizes import fits_broadcast, task_count
from hazeline.sources.schemas import READING_KEY

_KEY = ", ".join(READING_KEY)
_EXAMPLES_PER_TASK = (100_000, 8_000_000)

# As in MLlib, about this many examples place the borders of the bins. All examples are then binned and fitted.
_BORDER_EXAMPLES = 10_000

# If the histograms of all tasks together exceed this, the executors add them up before the driver does.
_DIRECT_RESULT_BYTES = 32 * 2**20

# Examples have a fixed size, so their number bounds an Arrow batch, and Spark need not measure it after every row.
_UNLIMITED_BATCH_BYTES_CONF = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    str(2**31 - 1),
)

_FEATURES_PER_SPLIT = {"all": int, "sqrt": lambda count: math.ceil(math.sqrt(count))}
_SUPPORTED_PARAMS = {
    *("numTrees", "maxIter", "maxDepth", "maxBins", "stepSize", "subsamplingRate"),
    *("featureSubsetStrategy", "minInstancesPerNode", "bootstrap", "seed"),
}
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class _Tree:
    """By node: the feature and last left bin of its split, that split's gain, and the count and sum of its targets."""

    number: int
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, list[float]] = field(default_factory=dict)

    def mean(self, node: int) -> float:
        count, total = self.totals[node]
        return total / max(count, 1)

    def cut_to(self, depth: int) -> _Tree:
        splits = {node: split for node, split in self.splits.items() if node < 2**depth}
        totals = {
            node: total
            for node, total in self.totals.items()
            if node < 2 ** (depth + 1)
        }
        return _Tree(self.number, splits, self.gains, totals)


def can_fit(estimators: Sequence[Estimator]) -> bool:
    """Whether all are forests or boosted trees with the same bins, and with no setting that only MLlib honours."""

    def is_plain(estimator: Estimator) -> bool:
        return (
            type(estimator) in (RandomForestRegressor, GBTRegressor)
            and _settings(estimator).keys() <= _SUPPORTED_PARAMS
            and estimator.getFeatureSubsetStrategy() in _FEATURES_PER_SPLIT
            and estimator.getMaxDepth() > 0
            and estimator.getMaxBins() <= 256
        )

    return (
        all(map(is_plain, estimators))
        and len({estimator.getMaxBins() for estimator in estimators}) == 1
    )


def fit_in_blocks(
    train: DataFrame,
    features: Sequence[str],
    levels: DataFrame,
    network_level: float,
    rows: int,
    estimators: Sequence[Estimator],
) -> list[Model]:
    """Fit estimators that :func:`can_fit` accepts on all ``rows`` examples, which have a reading key and a label.

    The station's level, as :func:`with_level` finds it, follows the ``features`` as the last one.
    """
    spark = train.sparkSession
    shared_root(spark)
    columns = [f"double({name})" for name in (*features, "station_level")]
    bins = estimators[0].getMaxBins()
    stride = max(1, rows // max(_BORDER_EXAMPLES, bins**2))
    with scratch_scope():
        sample = train.filter(
            f"pmod(xxhash64('borders', {_KEY}), {stride}) = 0"
        ).select("station_id", *features)
        drawn = (
            with_target_encoding(materialize(sample, "borders"), levels, network_level)
            .selectExpr(*columns)
            .collect()
        )
    borders = [
        _compute_bin_edges(values, bins)
        for values in np.array(drawn, float).reshape(-1, len(columns)).T
    ]
    tasks = task_count(spark, rows, *_EXAMPLES_PER_TASK)
    with task_setting(spark, *_UNLIMITED_BATCH_BYTES_CONF):
        packed = _packed(train, columns, levels, network_level, borders, tasks)
        binned = packed.rdd.map(blocks.unpack).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
    if any(isinstance(estimator, GBTRegressor) for estimator in estimators):
        # Boosting pairs blocks and residuals by position, so a lost block must come back in the same place.
        binned.checkpoint()
    try:
        grown = list(
            _fit_ensembles(binned, [len(cuts) + 1 for cuts in borders], estimators)
        )
    finally:
        binned.unpersist()
    return [
        _to_mllib_model(spark, estimator, trees, borders)
        for estimator, trees in zip(estimators, grown)
    ]


def _packed(
    train: DataFrame,
    columns: list[str],
    levels: DataFrame,
    network_level: float,
    borders: list[np.ndarray],
    tasks: int,
) -> DataFrame:
    """The examples as blocks, divided among ``tasks``.

    Levels that are too many to broadcast are joined to runs of a station's binned examples. Joining them first would
    shuffle and sort every example with all its features.
    """

    def vectors(examples: DataFrame, values: list[str], *others: str) -> DataFrame:
        # Spark hands one array to Python much faster than a column per feature.
        vector = f"array({', '.join(values)}) AS features"
        return examples.selectExpr(
            vector,
            f"xxhash64('draws', {_KEY}) AS hash",
            "double(label) AS label",
            *others,
        )

    if fits_broadcast(levels):
        encoded = vectors(with_target_encoding(train, levels, network_level), columns)
        return encoded.mapInArrow(
            lambda batches: blocks.pack_blocks(batches, borders), blocks.SCHEMA
        ).repartition(tasks)
    plain = vectors(train, columns[:-1], "station_id")
    runs = plain.mapInArrow(
        lambda batches: blocks.bin_station_runs(batches, borders[:-1]),
        blocks.RUN_SCHEMA,
    )
    return (
        SaltedRows(runs, ["station_id"], like=plain.select("station_id", "hash"))
        .join(levels, "left", "shuffle_hash", tasks)
        .fillna({"station_level": network_level})
        .select("examples", "station_level")
        .mapInArrow(lambda batches: blocks.pack_runs(batches, borders), blocks.SCHEMA)
        .repartition(tasks)
    )


def _settings(estimator: Estimator) -> dict[str, object]:
    return {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }


def _fit_ensembles(
    binned: RDD, sizes: Sequence[int], estimators: Sequence[Estimator]
) -> Iterator[list[_Tree]]:
    """The trees of each estimator, for features that have ``sizes`` bins.

    A tree's draws depend only on the seed and on its number and node. Forests that differ only in depth and size
    therefore agree in their common trees and levels, and share the passes for them.
    """

    def family(estimator: Estimator) -> tuple:
        return type(estimator), *sorted(
            (_settings(estimator) | {"maxDepth": 0, "numTrees": 0}).items()
        )

    forests: dict[tuple, list[_Tree]] = {}
    for estimator in estimators:
        if isinstance(estimator, GBTRegressor):
            yield _fit_boosted_trees(binned, sizes, estimator)
            continue
        if (key := family(estimator)) not in forests:
            kin = [other for other in estimators if family(other) == key]
            deepest = max(kin, key=RandomForestRegressor.getMaxDepth)
            forests[key] = _grow_trees(
                binned, sizes, deepest, range(max(other.getNumTrees() for other in kin))
            )
        yield [
            tree.cut_to(estimator.getMaxDepth())
            for tree in forests[key][: estimator.getNumTrees()]
        ]


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Points between distinct values that cut them into at most ``bins`` parts of about equal size."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return middles
    chosen: list[float] = []
    for middle, below, following in zip(middles, counts.cumsum(), counts[1:]):
        if below + following / 2 > (len(chosen) + 1) * len(values) / bins:
            chosen.append(middle)
    return np.array(chosen)


def _fit_boosted_trees(
    binned: RDD, sizes: Sequence[int], estimator: GBTRegressor
) -> list[_Tree]:
    """Fit each tree to what the earlier ones left unexplained.

    The bins and hashes of the checkpointed blocks are cached once. Only the residuals are cached anew for each tree.
    """
    trees: list[_Tree] = []
    cached: list[RDD] = []
    fixed = _cache_unbatched(binned.map(lambda block: block[:2]))
    current = binned
    try:
        for number in range(estimator.getMaxIter()):
            if trees:
                last = trees[-1]
                values = {
                    node: math.prod(_get_tree_scales(estimator, last)) * last.mean(node)
                    for node in last.totals
                }
                residuals = _cache_unbatched(
                    current.map(
                        partial(blocks.subtract, splits=last.splits, values=values)
                    )
                )
                cached.append(residuals)
                if number % estimator.getCheckpointInterval() == 0:
                    residuals.checkpoint()
                current = fixed.zip(residuals).map(lambda pair: (*pair[0], pair[1]))
            trees += _grow_trees(current, sizes, estimator, [number])
            if number == 0:
                binned.unpersist(blocking=True)
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for part in (fixed, *cached):
            part.unpersist()
    return trees


def _cache_unbatched(parts: RDD) -> RDD:
    """Cache one record per block. To zip records in batches of unknown size, PySpark would first rewrite both sides."""
    return parts._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _get_tree_scales(estimator: Estimator, tree: _Tree) -> tuple[float, float]:
    """A tree's weight, and the factor on its targets: the gradient of the squared error is twice the residual."""
    return (
        (estimator.getStepSize(), 2.0)
        if isinstance(estimator, GBTRegressor) and tree.number
        else (1.0, 1.0)
    )


def _grow_trees(
    binned: RDD, sizes: Sequence[int], estimator: Estimator, numbers: Sequence[int]
) -> list[_Tree]:
    """Grow trees together, with one pass over the blocks per level."""
    trees = [_Tree(number) for number in numbers]
    features = len(sizes)
    tried = _FEATURES_PER_SPLIT[estimator.getFeatureSubsetStrategy()](features)
    odds = _compute_sampling_thresholds(
        estimator.getSubsamplingRate(),
        estimator.hasParam("bootstrap") and estimator.getBootstrap(),
    )

    def chance(tree: _Tree, node: int) -> np.random.Generator:
        return np.random.default_rng([estimator.getSeed() % 2**64, tree.number, node])

    def request(tree: _Tree, nodes: list[int]) -> tuple:
        wanted = {
            node: sorted(chance(tree, node).permutation(features)[:tried].tolist())
            for node in nodes
        }
        return int(chance(tree, 0).integers(2**32)) | 1, odds, dict(tree.splits), wanted

    # Where all features are tried, only the smaller child is counted; its sibling is the rest of their parent.
    parents: list[dict[int, np.ndarray | None]] = [{1: None} for _ in trees]
    for _ in range(estimator.getMaxDepth()):
        if not any(parents):
            break
        requests = [request(tree, list(nodes)) for tree, nodes in zip(trees, parents)]
        found = iter(
            _summed(
                binned,
                requests,
                (sum(map(len, parents)), tried, 2, estimator.getMaxBins()),
                sizes,
            )
        )
        for index, (tree, (*_, wanted)) in enumerate(zip(trees, requests)):
            counted, parents[index] = parents[index], {}
            for (first, parent), own in zip(counted.items(), found):
                for node, histogram in [
                    (first, own),
                    *([] if parent is None else [(first ^ 1, parent - own)]),
                ]:
                    children = _split_node(
                        tree,
                        node,
                        wanted[first],
                        histogram,
                        estimator.getMinInstancesPerNode(),
                    )
                    parents[index] |= dict(
                        zip(
                            children, [histogram] if tried == features else [None, None]
                        )
                    )
    return trees


def _compute_sampling_thresholds(rate: float, with_replacement: bool) -> list[int]:
    """An example is drawn once for each of these bounds that its 32-bit lot reaches."""
    chances = (
        [math.exp(-rate) * rate**n / math.factorial(n) for n in range(8)]
        if with_replacement
        else [1 - rate]
    )
    return [min(int(share * 2**32), 2**32 - 1) for share in accumulate(chances)]


def _summed(
    binned: RDD, requests: Sequence[tuple], shape: tuple[int, ...], sizes: Sequence[int]
) -> np.ndarray:
    parts = binned.mapPartitions(
        partial(blocks.histograms, requests=requests, shape=shape, sizes=sizes)
    )
    is_small = 8 * math.prod(shape) * binned.getNumPartitions() <= _DIRECT_RESULT_BYTES
    return sum(parts.collect()) if is_small else parts.treeReduce(add)


def _split_node(
    tree: _Tree, node: int, features: Sequence[int], histogram: np.ndarray, least: int
) -> list[int]:
    """Split a node where its squared error falls most. Returns the children, if any, the smaller one first."""
    left = histogram.cumsum(axis=2)
    right = histogram[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
    count, _ = tree.totals.setdefault(node, left[0, :, -1].tolist())
    left = left[:, :, :-1]
    with np.errstate(all="ignore"):
        gains = (left[:, 1] / left[:, 0] - right[:, 1] / right[:, 0]) ** 2 * (
            left[:, 0] * right[:, 0] / count**2
        )
    gains = np.where(
        (left[:, 0] >= least) & (right[:, 0] >= least), np.nan_to_num(gains), 0
    )
    if math.sqrt(gains.max()) <= 1e-10 * abs(tree.mean(node)):
        return []
    # Of splits that are equal up to rounding the first wins, so that the order of summation decides nothing.
    slot, last_left = map(int, np.argwhere(gains >= gains.max() * (1 - 1e-9))[0])
    tree.splits[node], tree.gains[node] = (features[slot], last_left), float(
        gains[slot, last_left]
    )
    children = {
        2 * node: left[slot, :, last_left].tolist(),
        2 * node + 1: right[slot, :, last_left].tolist(),
    }
    tree.totals |= children
    return sorted(children, key=lambda child: children[child][0])


def _to_mllib_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: list[_Tree],
    borders: list[np.ndarray],
) -> Model:
    """Hand the trees to MLlib in the form in which it saves a model."""
    kind = (
        GBTRegressionModel
        if isinstance(estimator, GBTRegressor)
        else RandomForestRegressionModel
    )

    def description(name: str, **facts: object) -> str:
        common = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "defaultParamMap": {},
        }
        return json.dumps(
            {"class": f"org.apache.spark.ml.regression.{name}", **common, **facts}
        )

    settings = {**_settings(estimator), "impurity": estimator.getImpurity()}
    whole = description(
        kind.__name__, paramMap=settings, numFeatures=len(borders), numTrees=len(trees)
    )
    single = description("DecisionTreeRegressionModel", paramMap={})
    weights = [
        (tree.number, single, _get_tree_scales(estimator, tree)[0]) for tree in trees
    ]
    nodes = [
        (tree.number, node)
        for tree in trees
        for node in _serialize_nodes(
            tree, _get_tree_scales(estimator, tree)[1], borders
        )
    ]
    parts = {
        "metadata": ([(whole,)], "value string", "text"),
        "treesMetadata": (
            weights,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        "data": (nodes, _SAVED_NODE_SCHEMA, "parquet"),
    }
    with scratch_scope():
        path = scratch_folder(spark, "trees").path
        for name, (content, schema, file_format) in parts.items():
            create_small_dataframe(spark, content, schema).coalesce(1).write.save(
                f"{path}/{name}", file_format
            )
        return kind.load(path)


def _serialize_nodes(
    tree: _Tree, factor: float, borders: list[np.ndarray]
) -> Iterator[dict]:
    """The nodes in preorder. Neither forecasts nor importances use a node's own variance, which is left as NaN."""
    ids = {node: place for place, node in enumerate(sorted(tree.totals, key=bin))}
    for node, place in ids.items():
        count, total = tree.totals[node]
        feature, last_left = tree.splits.get(node, (-1, None))
        threshold = [float(borders[feature][last_left])] if node in tree.splits else []
        yield {
            "id": place,
            "prediction": factor * tree.mean(node),
            "impurity": math.nan,
            "impurityStats": [count, factor * total, math.nan],
            "rawCount": int(count),
            "gain": factor**2 * tree.gains[node] if node in tree.splits else -1.0,
            "leftChild": ids.get(2 * node, -1),
            "rightChild": ids.get(2 * node + 1, -1),
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }
