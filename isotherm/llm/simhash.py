"""Near-duplicate detection using SimHash (Charikar, 2002) and a vantage-point tree.

The top levels of the tree partition the distinct fingerprints into shards, replicating those near
a boundary to the neighboring shards. Each shard builds a subtree over its own fingerprints. The
search is exact, but a shard emits only enough edges to preserve connectivity. Each task contracts
a bounded number of edges locally, then star contraction computes the final connected components.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from isotherm.llm import vantage
from isotherm.llm.arrays import batch_by_size
from isotherm.llm.rows import (
    ROW_KEY,
    join_salted,
    select_kept_rows,
    materialize,
    select_text_columns,
)
from isotherm.llm.tasks import Batches, map_batches, make_text_udf, iter_tuples
from isotherm.llm.vantage import Probes
from isotherm.operators.components import connected_components
from isotherm.operators.layout import hint_shuffle_join

SEED = 42
SAMPLE_PER_SHARD = 64

_MIN_SHARD_SIZE = 2048
_BATCH_SIZE = 1 << 18
_EDGES_SCHEMA = "one long, other long"


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BATCH_SIZE):
        bit_counts += vantage.bit_counts(hashes[start : start + _BATCH_SIZE])
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id, row_key, fingerprint`` per row, with the fingerprint as a signed long."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def fingerprint_batch(batch: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_words)
            for text in batch.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_batch, "long")
    return select_text_columns(docs).select(
        "doc_id", ROW_KEY, fingerprint_udf("text").alias("fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 1 << 20,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id, kept, row_key`` per row.

    Two rows are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that row is flagged
    ``kept``. Null and empty texts have fingerprint 0 and are matched like any other text. Null ids
    sort last, so ``component_id`` is null only if every id in the component is. Identical rows get
    the same result. If different texts share the smallest id, the lowest text hash breaks the tie.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), ROW_KEY)
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "nodes"
    )
    edges = materialize(find_spanning_edges(nodes, max_distance, shard_size), "links")
    roots = connected_components(_contract_edges_locally(edges, shard_size))
    members = nodes.join(
        hint_shuffle_join(roots), F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    representatives = members.groupBy("root").agg(
        F.min("first")[ROW_KEY].alias("leader")
    )
    assignments = join_salted(members, representatives, "root", "fingerprint").select(
        "fingerprint", "leader"
    )
    return join_salted(fingerprints, assignments, "fingerprint", ROW_KEY).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col(ROW_KEY) == F.col("leader")).alias("kept"),
        ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per component from :func:`find_near_duplicates`."""
    return select_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def find_spanning_edges(
    nodes: DataFrame, max_distance: int = 4, shard_size: int = 1 << 20
) -> DataFrame:
    """Return edges ``one, other`` with the same connectivity as all pairs within ``max_distance``.

    ``nodes`` must be a materialized table of distinct ``fingerprint`` values. Shard boundaries are
    fitted on a sample of ``SAMPLE_PER_SHARD`` fingerprints per shard, so dense clusters are split
    like any other region. The boundaries affect only which shard finds a pair, not recall. Each
    task holds about ``shard_size`` fingerprints in memory and streams the probes from other shards.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("The distance between fingerprints is 0 to 64 bits")
    sc = nodes.sparkSession.sparkContext
    points = nodes.select("fingerprint")
    num_points = nodes.count()
    parallelism = min(sc.defaultParallelism, num_points // _MIN_SHARD_SIZE)
    target_shards = max(1, parallelism, math.ceil(num_points / shard_size))
    sample_weight = max(1, num_points // (target_shards * SAMPLE_PER_SHARD))
    sample = points.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_weight)) == 0
    ).toArrow()
    routing_tree = vantage.build_tree(
        np.sort(_as_uint64(sample[0])),
        math.ceil(1.5 * len(sample) / target_shards),
        weight=sample_weight,
    )
    broadcast_tree = sc.broadcast(routing_tree)

    def route_to_shards(batches: Batches) -> Batches:
        shard_ids = {
            id(leaf): shard_id
            for shard_id, leaf in enumerate(vantage.get_leaves(broadcast_tree.value))
        }
        for buffered in batch_by_size(
            (_as_uint64(batch[0]) for batch in batches), _BATCH_SIZE
        ):
            probes = Probes.at_home(np.concatenate(buffered), max_distance)
            for leaf, (values, slack, is_local) in vantage.route_probes(
                broadcast_tree.value, probes, max_distance
            ):
                yield pa.record_batch(
                    {
                        "shard": pa.array([shard_ids[id(leaf)]] * 2, pa.int32()),
                        "visiting": [False, True],
                        "points": [
                            values[mask].tobytes() for mask in (is_local, ~is_local)
                        ],
                        "slack": [
                            slack[mask].tobytes() for mask in (is_local, ~is_local)
                        ],
                    }
                )

    def search_shards(batches: Batches) -> Batches:
        leaves = vantage.get_leaves(broadcast_tree.value)
        for (shard_id, is_remote), rows in groupby(
            iter_tuples(batches), lambda row: row[:2]
        ):
            if is_remote:
                edge_batches = shard.links_from(_decode_probes(rows))
            else:
                local_points = np.frombuffer(
                    b"".join(row[2] for row in rows), np.uint64
                )
                shard = _Shard(local_points, leaves[shard_id].unused, max_distance)
                edge_batches = [shard.inner_links()]
            for endpoints in edge_batches:
                yield pa.record_batch(
                    [column.view(np.int64) for column in endpoints], ["one", "other"]
                )

    routed_df = map_batches(
        points,
        route_to_shards,
        "shard int, visiting boolean, points binary, slack binary",
    )
    partitioned_df = routed_df.repartitionById(
        len(vantage.get_leaves(routing_tree)), "shard"
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", "visiting")
    return map_batches(sorted_df, search_shards, _EDGES_SCHEMA)


def _contract_edges_locally(edges: DataFrame, batch_size: int) -> DataFrame:
    """Contract each batch of materialized edges into equivalent star graphs without a shuffle."""

    def contract_edges(batches: Batches) -> Batches:
        for buffered in batch_by_size(batches, batch_size):
            endpoints = np.concatenate(
                [np.stack(batch.columns) for batch in buffered], axis=1
            )
            union_find = _UnionFind(np.unique(endpoints))
            union_find.unite(*endpoints)
            yield pa.record_batch(list(union_find.stars()), ["one", "other"])

    return map_batches(
        edges.coalesce(edges.count() // batch_size + 1), contract_edges, _EDGES_SCHEMA
    )


class _UnionFind:
    """Union-find over sorted points, where each set's root is its smallest point."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._parents = np.arange(len(points))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of points."""
        left = self.root_numbers(left)
        right = self.root_numbers(right)
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            left, right = np.split(self._roots(np.append(left, right)), 2)

    def root_numbers(self, points: np.ndarray) -> np.ndarray:
        """Return the index in ``self.points`` of each given point's root."""
        return self._roots(np.searchsorted(self.points, points))

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root points and their roots as parallel arrays."""
        roots = self.points[self.root_numbers(self.points)]
        return self.points[roots != self.points], roots[roots != self.points]

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parents[indices]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[indices] = roots = parents
        return roots


class _Shard:
    """Vantage-point tree and connected components for one shard's local fingerprints."""

    def __init__(self, points: np.ndarray, unused: int, max_distance: int):
        self._forest = _UnionFind(np.sort(points))
        self._tree = vantage.build_tree(self._forest.points, unused=unused)
        self._max_distance = max_distance

    def inner_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Cluster the local fingerprints and return edges to each component's smallest member."""
        probes = Probes.at_home(self._forest.points, self._max_distance)
        for endpoints in vantage.find_close_pairs(
            self._tree, probes, self._max_distance
        ):
            self._forest.unite(*endpoints)
        return self._forest.stars()

    def links_from(
        self, remote_probes: Iterable[Probes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield one edge from each remote probe to each local component that it matches."""
        for probes in remote_probes:
            pairs = vantage.find_close_pairs(self._tree, probes, self._max_distance)
            for buffered in batch_by_size(
                pairs, _BATCH_SIZE, lambda endpoints: len(endpoints[0])
            ):
                queries, matches = np.concatenate(buffered, axis=1)
                queries, query_indices = np.unique(queries, return_inverse=True)
                roots = self._forest.root_numbers(matches)
                roots, query_indices = np.divmod(
                    np.unique(roots * len(queries) + query_indices), len(queries)
                )
                yield queries[query_indices], self._forest.points[roots]


def _decode_probes(rows: Iterable[tuple]) -> Iterator[Probes]:
    for buffered in batch_by_size(rows, _BATCH_SIZE, lambda row: len(row[3])):
        points = np.frombuffer(b"".join(row[2] for row in buffered), np.uint64)
        slack = np.frombuffer(b"".join(row[3] for row in buffered), np.int8)
        yield Probes(points, slack, np.zeros(len(points), bool))


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(values, np.int64).view(np.uint64)
