"""Exact Hamming-distance similarity join on 64-bit fingerprints, using a vantage-point tree.

Each node partitions its fingerprints into those inside and outside a radius around its vantage point. By the triangle
inequality, if the split separates a close pair, both points lie in a narrow margin on either side of the radius. A
node therefore has an inner branch, an outer branch, and boundary branches that join one side's margin with the
other's; all other pairs are pruned (Yianilos 1993; Jacox and Samet, "Metric Space Similarity Joins", 2008).

Nested margins would make the work grow as O(n^1.5), so large nodes measure distance in a single 16-bit segment. A pair
in the boundary branch must differ in that segment, which reduces its remaining distance budget by one bit. Each
boundary thus narrows the margins in its subtree until they are empty.

The top of the tree is fitted to a sample and used to partition all fingerprints into shards. Each task then builds the
subtree for its shard. The sample affects only shard balance, never which pairs are found.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from logscope.session import register_pickle_by_value

_MAX_SAMPLE = 250_000
_SAMPLE_PER_SHARD, _MIN_SAMPLE_PER_SHARD = 64, 16
# Limits the broadcast size. Past this limit, shards grow in size rather than in number.
_MAX_SPLITS = 250_000
_PAIRS_PER_LEAF = 1 << 16
_SEGMENTS = tuple(0xFFFF << shift for shift in range(0, 64, 16))
# A segment split has wider margins than a full-fingerprint split, so it only pays off for deep subtrees.
_MIN_ROWS_PER_SEGMENT_SPLIT = 1 << 16
_BOTH, _QUERY, _POINT = 0, 1, 2


class _Split(NamedTuple):
    vantage: int
    radius: int
    bits: int


class _Branch(NamedTuple):
    """Candidate pairs between ``points`` and ``queries``, or within ``points`` if ``queries`` is None.

    Every candidate pair differs in each segment listed in ``differing``.
    """

    points: np.ndarray
    queries: np.ndarray | None = None
    differing: tuple[int, ...] = ()

    @property
    def roles(self) -> dict[int, np.ndarray]:
        return (
            {_BOTH: self.points}
            if self.queries is None
            else {_POINT: self.points, _QUERY: self.queries}
        )

    def median_split(self, rows_per_point: int = 1) -> _Split:
        """Choose a median-distance split of the larger side, which must have at least two distinct fingerprints."""
        larger_side = max(self.roles.values(), key=len)
        vantage = larger_side[len(larger_side) // 2]
        bit_diffs = larger_side ^ vantage
        varying_bits = int(np.bitwise_or.reduce(bit_diffs))
        unused_segments = [
            segment
            for segment in _SEGMENTS
            if segment & varying_bits and segment not in self.differing
        ]
        is_large = len(larger_side) * rows_per_point >= _MIN_ROWS_PER_SEGMENT_SPLIT
        bitmask = sum(unused_segments[:1] if is_large else unused_segments) or sum(
            _SEGMENTS
        )
        cumulative_counts = np.cumsum(
            np.bincount(np.bitwise_count(bit_diffs & np.uint64(bitmask)))
        )
        return _Split(
            int(vantage),
            int(np.abs(cumulative_counts[:-1] - len(larger_side) / 2).argmin()),
            bitmask,
        )

    def children(self, split: _Split, max_distance: int) -> list["_Branch"]:
        """Return child branches that together cover every close pair in this branch exactly once."""
        differing = self.differing
        margin = max_distance - sum(not segment & split.bits for segment in differing)
        boundary_differing = (
            (*differing, split.bits) if split.bits in _SEGMENTS else differing
        )
        inner, outer, inner_margin, outer_margin = _split_with_overlap(
            self.points, split, margin
        )
        if self.queries is None:
            return [
                _Branch(inner),
                _Branch(outer),
                _Branch(outer_margin, inner_margin, boundary_differing),
            ]
        inner_queries, outer_queries, inner_margin_queries, outer_margin_queries = (
            _split_with_overlap(self.queries, split, margin)
        )
        boundaries = [
            _Branch(outer_margin, inner_margin_queries, boundary_differing),
            _Branch(inner_margin, outer_margin_queries, boundary_differing),
        ]
        return [
            _Branch(inner, inner_queries, differing),
            _Branch(outer, outer_queries, differing),
            *boundaries,
        ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int = 2_000_000
) -> DataFrame:
    """Return edges (``fingerprint``, ``linked``) with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have one row per distinct ``fingerprint`` and is scanned three times. Each shard holds up to
    roughly ``shard_rows`` rows and emits at most one edge per fingerprint, however dense a component is.
    """
    register_pickle_by_value()
    sc = fingerprints.sparkSession.sparkContext
    values = fingerprints.select("fingerprint")
    n_rows = values.count()
    shard_fraction = min(shard_rows / max(n_rows, 1), 1 / sc.defaultParallelism)
    rows_per_point = (
        n_rows // min(int(_SAMPLE_PER_SHARD / shard_fraction), _MAX_SAMPLE) + 1
    )
    sample = values.filter(pmod(xxhash64("fingerprint"), rows_per_point) == 0).toArrow()
    broadcast_splits = sc.broadcast(
        _fit_splits(
            np.sort(_to_uint64_fingerprints(sample)),
            rows_per_point,
            shard_fraction,
            max_distance,
        )
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_to_shards(
                _to_uint64_fingerprints(batch), broadcast_splits.value, max_distance
            )

    def link_shard(shard: pa.Table) -> pa.Table:
        return _link_within_shard(shard, max_distance)

    shards = values.mapInArrow(
        assign_shards, "shard string, role byte, fingerprint long"
    )
    return shards.groupBy("shard").applyInArrow(
        link_shard, "fingerprint long, linked long"
    )


def _to_uint64_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _split_with_overlap(
    points: np.ndarray, split: _Split, margin: int
) -> tuple[np.ndarray, ...]:
    signed_distance = (
        np.bitwise_count(
            (points ^ np.uint64(split.vantage)) & np.uint64(split.bits)
        ).view(np.int8)
        - split.radius
    )
    is_inner = signed_distance <= 0
    in_margin = (signed_distance > -margin) & (signed_distance <= margin)
    return (
        points[is_inner],
        points[~is_inner],
        points[is_inner & in_margin],
        points[~is_inner & in_margin],
    )


def _fit_splits(
    sample: np.ndarray, rows_per_point: int, shard_fraction: float, max_distance: int
) -> dict[str, tuple[int, ...]]:
    """Fit splits, keyed by path from the root, until no branch holds more than ``shard_fraction`` of the sample."""
    splits, queue = {}, deque([("", _Branch(sample))])
    while queue and len(splits) < _MAX_SPLITS:
        path, branch = queue.popleft()
        if sum(map(len, branch.roles.values())) > max(
            shard_fraction * len(sample), _MIN_SAMPLE_PER_SHARD
        ):
            split = branch.median_split(rows_per_point)
            splits[path] = tuple(split)
            queue += [
                (f"{path}{i}", child)
                for i, child in enumerate(branch.children(split, max_distance))
            ]
    return splits


def _assign_to_shards(
    points: np.ndarray, splits: dict[str, tuple[int, int]], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Assign each point to its primary shard and replicate it to any boundary shards that it overlaps."""
    stack = [("", _Branch(points))]
    while stack:
        path, branch = stack.pop()
        members_by_role = {
            role: members for role, members in branch.roles.items() if len(members)
        }
        if members_by_role and path in splits:
            children = branch.children(_Split(*splits[path]), max_distance)
            stack += [(f"{path}{i}", child) for i, child in enumerate(children)]
            continue
        for role, members in members_by_role.items():
            roles = np.full(len(members), role, np.int8)
            yield pa.record_batch(
                {
                    "shard": pa.repeat(path, len(members)),
                    "role": roles,
                    "fingerprint": members.view(np.int64),
                }
            )


def _link_within_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its component, using union-find over the shard's close pairs."""
    values = _to_uint64_fingerprints(shard)
    roles = shard["role"].to_numpy()
    branch = (
        _Branch(values)
        if roles[0] == _BOTH
        else _Branch(values[roles == _POINT], values[roles == _QUERY])
    )
    nodes = np.sort(values)
    parents = np.arange(len(nodes))
    for pairs in _iter_close_pairs(branch, max_distance):
        left, right = _find_roots(parents, np.searchsorted(nodes, pairs))
        while (left != right).any():
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            left = _find_roots(parents, left)
            right = _find_roots(parents, right)
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    is_non_root = roots != nodes
    return pa.table(
        {
            "fingerprint": nodes[is_non_root].view(np.int64),
            "linked": roots[is_non_root].view(np.int64),
        }
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return parents[nodes]


def _iter_close_pairs(root: _Branch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield all pairs within ``max_distance`` under ``root`` as 2-by-n arrays, one size-bounded leaf at a time."""
    stack = [root]
    while stack:
        branch = stack.pop()
        queries = branch.points if branch.queries is None else branch.queries
        if len(branch.points) * len(queries) > _PAIRS_PER_LEAF:
            stack += [
                child
                for child in branch.children(branch.median_split(), max_distance)
                if len(child.points)
            ]
        elif len(
            matches := np.flatnonzero(
                np.bitwise_count(branch.points[:, None] ^ queries) <= max_distance
            )
        ):
            yield np.stack(
                [
                    branch.points[matches // len(queries)],
                    queries[matches % len(queries)],
                ]
            )
