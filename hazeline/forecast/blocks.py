"""Executor-side operations on blocks of binned training examples.

A block consists of three arrays: bin indices (one row per feature), a hash of each example's key, and the target
values. Tree nodes are numbered from 1, and node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
Splits = Mapping[int, tuple[int, int]]

SCHEMA = "bins binary, hashes binary, targets binary"
RUN_SCHEMA = "station_id string, hash bigint, examples binary"
_BLOCK_EXAMPLES = 200_000

# Maximum cells in a feature bundle's joint histogram, sized to fit in the CPU cache, and maximum total cells when one
# such histogram is allocated for each node in a pass.
_BUNDLE_CELLS, _PASS_CELLS = 2**12, 2**19

# Up to this many nodes per tree, filtering examples per node is faster even if the nodes' candidate features differ.
_FEW_NODES_THRESHOLD = 2

# Process sampled examples in chunks so the intermediate arrays fit in the CPU cache.
_EXAMPLES_PER_CHUNK = 2**14


def pack_blocks(
    batches: Iterable[pa.RecordBatch], bin_edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (feature array, key hash, label) and serialize them as one row per block."""
    return _concat_into_blocks(_bin_batch(batch, bin_edges) for batch in batches)


def bin_station_runs(
    batches: Iterable[pa.RecordBatch], bin_edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin rows as in :func:`pack_blocks`, emitting one row per contiguous ``station_id`` run with its first hash."""
    for batch in batches:
        records = np.empty(batch.num_rows, _record_dtype(len(bin_edges)))
        bins, records["hash"], records["target"] = _bin_batch(batch, bin_edges)
        records["bins"] = bins.T
        runs = pc.run_end_encode(batch["station_id"])
        offsets = np.append(0, runs.run_ends)
        buffers = [
            None,
            *map(
                pa.py_buffer,
                ((offsets * records.itemsize).astype(np.int32), records.view(np.uint8)),
            ),
        ]
        examples = pa.Array.from_buffers(pa.binary(), len(runs.values), buffers)
        first_hashes = batch["hash"].take(offsets[:-1])
        yield pa.record_batch(
            {"station_id": runs.values, "hash": first_hashes, "examples": examples}
        )


def pack_runs(
    batches: Iterable[pa.RecordBatch], bin_edges: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack runs into one row per block. Each input row holds a run's examples and their shared last feature."""

    def iter_chunks() -> Iterator[Block]:
        dtype = _record_dtype(len(bin_edges) - 1)
        for examples, shared_feature in (batch.columns for batch in batches):
            records = np.frombuffer(b"".join(examples.to_pylist()), dtype)
            run_lengths = pc.binary_length(examples).to_numpy() // dtype.itemsize
            shared_bins = _bin_values(
                _to_finite_array(shared_feature), bin_edges[-1]
            ).repeat(run_lengths)
            for start in range(0, len(records), _BLOCK_EXAMPLES):
                chunk, shared_chunk = (
                    array[start : start + _BLOCK_EXAMPLES]
                    for array in (records, shared_bins)
                )
                yield np.array([*chunk["bins"].T, shared_chunk]), chunk["hash"], chunk[
                    "target"
                ]

    return _concat_into_blocks(iter_chunks())


def unpack(row: Sequence[bytes]) -> Block:
    """Deserialize a row produced by :func:`pack_blocks` into its arrays."""
    bins, hashes, targets = map(np.frombuffer, row, (np.uint8, np.uint32, np.float64))
    return bins.reshape(-1, len(targets)), hashes, targets


def histograms(
    blocks: Iterable[Block],
    requests: Sequence[tuple],
    shape: tuple[int, ...],
    sizes: Sequence[int] | None = None,
) -> list[np.ndarray]:
    """Compute the count and sum of sampled targets per requested node, candidate feature and bin.

    Each request holds a tree's hash multiplier and sampling thresholds, its splits, and candidate features by node.
    ``sizes`` gives the number of bins per feature and defaults to the maximum that ``shape`` allows.

    Features are aggregated in bundles. One addition per example updates a bundle's joint histogram, with the count in
    the real part and the sum in the imaginary part. Its marginals are the per-feature histograms.
    The many small nodes deep in a forest share few bundles, so they are aggregated in one scan per tree instead.
    """
    # Workers run garbage collection after every task, and traversing imported modules takes as long as a short pass.
    if TaskContext.get() is not None:
        gc.collect()
        gc.freeze()
    feature_subsets = {
        tuple(features)
        for *_, candidates in requests
        for features in candidates.values()
    }
    if len(feature_subsets) > 1 and shape[0] > _FEW_NODES_THRESHOLD * len(requests):
        return [_compute_histograms_per_tree(blocks, requests, shape)]
    max_cells = min(_BUNDLE_CELLS, _PASS_CELLS // shape[0])

    def init_histograms(features: Sequence[int]) -> dict[tuple[int, ...], np.ndarray]:
        num_bins = {
            feature: sizes[feature] if sizes else shape[-1] for feature in features
        }
        return {
            bundle: np.zeros([*map(num_bins.get, bundle)], complex)
            for bundle in _bundle_features(num_bins, max_cells)
        }

    hists = [
        {node: init_histograms(features) for node, features in candidates.items()}
        for *_, candidates in requests
    ]
    for bins, hashes, targets in blocks:
        get_indices = cache(partial(_joint_histogram_indices, bins))
        for (multiplier, thresholds, splits, _), by_node in zip(requests, hists):
            sample_counts = _compute_sample_counts(
                hashes * np.uint32(multiplier), thresholds
            )
            for node, mask in _iter_leaf_masks(bins, splits, sample_counts > 0):
                if node in by_node:
                    rows = np.flatnonzero(mask)
                    stats = sample_counts.take(rows).astype(complex)
                    np.multiply(stats.real, targets.take(rows), out=stats.imag)
                    for bundle, joint in by_node[node].items():
                        np.add.at(
                            joint.reshape(-1),
                            get_indices(bundle, joint.shape).take(rows).astype(np.intp),
                            stats,
                        )

    result = np.zeros(shape)
    nodes = (
        (candidates[node], by_node[node])
        for (*_, candidates), by_node in zip(requests, hists)
        for node in candidates
    )
    for node_hists, (features, by_bundle) in zip(result, nodes):
        for bundle, joint in by_bundle.items():
            for axis, feature in enumerate(bundle):
                marginal = (
                    np.moveaxis(joint, axis, 0)
                    .reshape(joint.shape[axis], -1)
                    .sum(axis=1)
                )
                node_hists[features.index(feature), :, : len(marginal)] = (
                    marginal.real,
                    marginal.imag,
                )
    return [result]


def subtract(block: Block, splits: Splits, values: Mapping[int, float]) -> np.ndarray:
    """Return the residuals after subtracting a tree's predictions from the block's targets."""
    bins, hashes, targets = block
    leaf_indices = np.zeros(len(targets), np.min_scalar_type(len(splits)))
    leaf_values = []
    for node, mask in _iter_leaf_masks(bins, splits, np.ones(len(targets), bool)):
        leaf_indices += mask.view(np.uint8) * leaf_indices.dtype.type(len(leaf_values))
        leaf_values.append(values[node])
    return targets - np.take(leaf_values, leaf_indices)


def _bin_batch(batch: pa.RecordBatch, bin_edges: Sequence[np.ndarray]) -> Block:
    features = np.ascontiguousarray(
        _to_finite_array(batch["features"].flatten()).reshape(-1, len(bin_edges)).T
    )
    bins = np.array(list(map(_bin_values, features, bin_edges)))
    # Copy the labels, since a view would keep the whole batch in memory.
    return (
        bins,
        batch["hash"].to_numpy().astype(np.uint32),
        _to_finite_array(batch["label"]).copy(),
    )


def _to_finite_array(column: pa.Array) -> np.ndarray:
    values = column.to_numpy(zero_copy_only=False)
    if not np.isfinite(values).all():
        raise ValueError("features and labels must be finite numbers")
    return values


def _bin_values(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    # With few bin edges, a vectorized comparison is faster than a binary search, whose branches are unpredictable.
    return (values > cuts[:, None]).view(np.uint8).sum(0, np.uint8)


def _record_dtype(features: int) -> np.dtype:
    return np.dtype(
        [("bins", np.uint8, (features,)), ("hash", np.uint32), ("target", np.float64)]
    )


def _concat_into_blocks(chunks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    def serialize_block(buffered: list[Block]) -> pa.RecordBatch:
        arrays = [
            [np.concatenate(column_chunks, axis=-1).tobytes()]
            for column_chunks in zip(*buffered)
        ]
        return pa.record_batch(arrays, names=["bins", "hashes", "targets"])

    buffered: list[Block] = []
    for chunk in chunks:
        buffered.append(chunk)
        if sum(len(targets) for *_, targets in buffered) >= _BLOCK_EXAMPLES:
            yield serialize_block(buffered)
            buffered = []
    if buffered:
        yield serialize_block(buffered)


def _compute_histograms_per_tree(
    blocks: Iterable[Block], requests: Sequence[tuple], shape: tuple[int, ...]
) -> np.ndarray:
    """Compute :func:`histograms` in one scan per tree, looking up the candidate features of each example's node."""
    _, num_candidates, _, num_bins = shape
    # Each tree has one extra node index that collects the examples from all unrequested leaves.
    hists = [
        np.zeros((num_candidates, len(candidates) + 1, num_bins), complex)
        for *_, candidates in requests
    ]
    for bins, hashes, targets in blocks:
        for (multiplier, thresholds, splits, candidates), tree_hists in zip(
            requests, hists
        ):
            sample_hashes = hashes * np.uint32(multiplier)
            rows = np.flatnonzero(sample_hashes >= min(thresholds))
            *node_indices, discard_index = np.arange(
                len(candidates) + 1, dtype=np.min_scalar_type(len(candidates))
            )
            leaf_indices = np.broadcast_to(
                _map_leaf_values(
                    bins, splits, dict(zip(candidates, node_indices)), discard_index
                ),
                len(targets),
            )
            feature_offsets = np.array(
                [*candidates.values(), [0] * num_candidates]
            ).T * len(targets)
            for chunk in np.array_split(rows, 1 + len(rows) // _EXAMPLES_PER_CHUNK):
                stats = _compute_sample_counts(
                    sample_hashes.take(chunk), thresholds
                ).astype(complex)
                np.multiply(stats.real, targets.take(chunk), out=stats.imag)
                leaves = leaf_indices.take(chunk).astype(np.intp)
                leaf_offsets = leaves * num_bins
                for hist, offsets in zip(tree_hists, feature_offsets):
                    np.add.at(
                        hist.reshape(-1),
                        leaf_offsets + bins.take(offsets.take(leaves) + chunk),
                        stats,
                    )
    combined = np.concatenate([tree_hists[:, :-1] for tree_hists in hists], axis=1)
    return np.stack([combined.real, combined.imag], axis=2).swapaxes(0, 1)


def _compute_sample_counts(
    sample_hashes: np.ndarray, thresholds: Sequence[int]
) -> np.ndarray:
    return sum((sample_hashes >= threshold).view(np.uint8) for threshold in thresholds)


def _map_leaf_values(
    bins: np.ndarray,
    splits: Splits,
    leaf_values: Mapping[int, np.integer],
    otherwise: np.integer,
    node: int = 1,
) -> np.ndarray | np.integer:
    """Look up each example's leaf in ``leaf_values``, defaulting to ``otherwise``."""
    if node not in splits:
        return leaf_values.get(node, otherwise)
    feature, split_bin = splits[node]
    left, right = (
        _map_leaf_values(bins, splits, leaf_values, otherwise, child)
        for child in (2 * node, 2 * node + 1)
    )
    # Branchless select: avoids the per-example branch in np.where.
    return left ^ ((left ^ right) * (bins[feature] > split_bin).view(np.uint8))


def _bundle_features(sizes: Mapping[int, int], max_cells: int) -> list[tuple[int, ...]]:
    """Bundle features by first-fit decreasing, keeping the product of each bundle's ``sizes`` within ``max_cells``."""
    bundles: list[list[int]] = []
    for feature in sorted(sizes, key=sizes.get, reverse=True):
        eligible_bundles = [
            bundle
            for bundle in bundles
            if math.prod(map(sizes.get, [*bundle, feature])) <= max_cells
        ]
        if eligible_bundles:
            eligible_bundles[0].append(feature)
        else:
            bundles.append([feature])
    return list(map(tuple, bundles))


def _joint_histogram_indices(
    bins: np.ndarray, bundle: tuple[int, ...], sizes: tuple[int, ...]
) -> np.ndarray:
    """Return each example's index into a bundle's flattened joint histogram."""
    indices = bins[bundle[0]].astype(np.uint16)
    for feature, size in zip(bundle[1:], sizes[1:]):
        indices *= size
        indices += bins[feature]
    return indices


def _iter_leaf_masks(
    bins: np.ndarray, splits: Splits, mask: np.ndarray, node: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    if node not in splits:
        yield node, mask
        return
    feature, split_bin = splits[node]
    left_mask = mask & (bins[feature] <= split_bin)
    yield from _iter_leaf_masks(bins, splits, left_mask, 2 * node)
    yield from _iter_leaf_masks(bins, splits, mask ^ left_mask, 2 * node + 1)
