"""Near-duplicate embedding detection using an inverted multi-index, with exact verification.

Identical vectors are deduplicated first. Each distinct vector is indexed in one home cell and
probes nearby cells, where its cosine similarity to the indexed vectors is computed in double
precision. A task processes a whole group of neighbouring cells, so a vector is shuffled once per
group along with its probe list, and between any two groups vectors are sent in one direction only.
Skewed groups are split into bounded tiles, which return link counts and spanning forests rather
than pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.llm.arrays import (
    expand_counts,
    group_batches_by_key,
    build_list_array,
    find_component_roots,
    coalesce_batches,
    find_run_starts,
)
from wardlens.llm.components import connected_components
from wardlens.llm.frames import (
    broadcast_model,
    repartition_by_keys,
    stored,
    tidy,
    join_aggregate,
)
from wardlens.llm.multi_index import MultiIndex, l2_normalize
from wardlens.runtime import broadcast_if_small

_IS_LINKABLE_SQL = """coalesce(label IS NOT NULL AND exists(embedding, it -> it <> 0)
    AND forall(embedding, it -> abs(it) < double('inf')), false)"""

_ROUTE_SCHEMA = "route array<struct<group: bigint, home: bigint, cells: array<bigint>>>"
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class SearchConfig:
    """Settings for near-duplicate embedding search.

    Two vectors are linked if their cosine similarity is at least `threshold`. `recall` is the
    target recall for pairs exactly at the threshold. The index is fitted on at most `sample_rows`
    distinct vectors, with codebooks sized for about `cell_rows` vectors per cell. A task holds
    about `tile_rows` indexed vectors and as many query vectors.
    """

    threshold: float = 0.98
    recall: float = 0.999
    sample_rows: int = 50_000
    cell_rows: int = 128
    tile_rows: int = 16_384
    seed: int = 0


@tidy
def near_vectors(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicate `embedding` vectors within each `label`.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for every row. Only vectors with the same
    dimension and the same non-null label are compared. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked. A component's id is its smallest non-null
    `vec_id`, which is the vector kept. Duplicate rows are linked like any other identical vectors.
    Other columns are ignored, and empty input gives empty output.
    """
    rows = _add_vector_digest(embeddings)
    nodes = _build_nodes(rows)
    links = stored(
        _find_links(_assign_probe_cells(nodes, search), search), "vector-links"
    )
    roots = connected_components(
        links.filter("other IS NOT NULL").select("node", "other")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = (
        nodes.drop("embedding")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
    )
    clustered = clustered.withColumn("root", F.coalesce("root", "node"))
    component_ids = clustered.groupBy("root").agg(F.min("first_id").alias("name"))
    return (
        rows.select("vec_id", "content")
        .join(join_aggregate(clustered, component_ids, "root"), "content", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(name, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def measure_recall(
    embeddings: DataFrame, search: SearchConfig = SearchConfig(), every: int = 50
) -> float:
    """Measure the link recall of `near_vectors` on the vectors whose id is divisible by `every`.

    The ground truth is a tiled brute-force comparison of those vectors with all vectors of the same
    label. Returns 1 if there are no true links.
    """
    rows = _add_vector_digest(embeddings)
    nodes = _build_nodes(rows)
    sampled_rows = rows.filter(F.col("vec_id") % every == 0)
    sampled_nodes = sampled_rows.select("content").join(nodes, "content")
    common_cols = ("node", "copies", "embedding", "space AS group")
    indexed = nodes.selectExpr(*common_cols, "0L AS home", "NULL AS cells")
    queries = sampled_nodes.selectExpr(
        *common_cols, "NULL AS home", "array(0L) AS cells"
    )
    true_links = _find_links(indexed.union(queries.distinct()), search, one_way=False)
    link_counts = true_links.groupBy("node").agg(F.sum("links").alias("links"))
    num_true_links = (
        sampled_nodes.join(link_counts, "node", "left")
        .agg(F.expr("sum(copies - 1 + coalesce(links, 0))"))
        .first()[0]
    )
    results = near_vectors(embeddings, search).filter(F.col("vec_id") % every == 0)
    return (
        results.agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links
        else 1.0
    )


def _add_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Add `content`, a digest of the label and vector that is null for rows that cannot link."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    return embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(F.expr(_IS_LINKABLE_SQL), digest).alias("content"),
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors and assign each a `node` id. Vectors are compared within a `space`."""
    grouped = rows.filter(_IS_LINKABLE_SQL).groupBy(
        "content", F.xxhash64("label", F.size("embedding")).alias("space"), "embedding"
    )
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    # Sort first so that the generated ids are deterministic across task retries.
    return stored(
        deduplicated.sortWithinPartitions("content").withColumn(
            "node", F.monotonically_increasing_id()
        ),
        "vectors",
    )


def _assign_probe_cells(nodes: DataFrame, search: SearchConfig) -> DataFrame:
    """Return one row per node and probed `group`, with the `cells` to probe in that group.

    `home` is set only for the group that contains the node's home cell.
    """
    sample = (
        nodes.orderBy("content").limit(search.sample_rows).select("embedding").toArrow()
    )
    matrices = [
        matrix
        for _, matrix in _group_by_dimension(sample["embedding"].combine_chunks())
    ]
    training_vectors = max(matrices, key=len, default=np.ones((1, 1)))
    num_codewords = math.ceil(math.sqrt((1 + nodes.count()) / search.cell_rows))
    index = MultiIndex.fit(
        training_vectors, num_codewords, search.threshold, search.recall, search.seed
    )
    route_fn = partial(_route_batches, index=broadcast_model(nodes.sparkSession, index))
    grid_size = F.ceil(F.sqrt(2 * F.count("*") / search.tile_rows)).alias("side")
    grid_sizes = broadcast_if_small(
        nodes.groupBy("space").agg(grid_size), max_rows=1_000_000
    )
    vectors = nodes.select("space", "node", "copies", "embedding").join(
        grid_sizes, "space"
    )
    schema = StructType([*vectors.schema, *StructType.fromDDL(_ROUTE_SCHEMA)])
    probes = stored(vectors.mapInArrow(route_fn, schema), "routes").select(
        "*", F.inline("route")
    )
    return probes.select(
        "node",
        "copies",
        "embedding",
        F.xxhash64("space", "group").alias("group"),
        "home",
        "cells",
    )


def _split_into_tiles(probes: DataFrame, search: SearchConfig) -> DataFrame:
    """Split each group into a grid that pairs every query with every indexed vector exactly once."""

    def num_splits(role_col: str) -> Column:
        return F.ceil(F.count(role_col) / search.tile_rows)

    def split_id(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    def all_split_ids(count_col: str, role_col: str) -> Column:
        ids = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.when(F.col(role_col).isNotNull(), ids).otherwise(F.array())

    grids = probes.groupBy("group").agg(
        num_splits("cells").alias("height"), num_splits("home").alias("width")
    )
    row_tiles = F.transform(
        all_split_ids("width", "cells"),
        lambda i: split_id("height") * F.col("width") + i,
    )
    column_tiles = F.transform(
        all_split_ids("height", "home"),
        lambda i: i * F.col("width") + split_id("width"),
    )
    grids = stored(grids.filter("height > 0 AND width > 0"), "grids")
    joined = probes.join(broadcast_if_small(grids, max_rows=1_000_000), "group")
    return joined.withColumn(
        "at", F.explode(F.array_union(row_tiles, column_tiles))
    ).select(
        F.xxhash64("group", "at").alias("tile"),
        "node",
        "copies",
        "embedding",
        F.col("home").isNotNull().alias("local"),
        F.when(F.expr("at % width") == split_id("width"), F.col("home")).alias("home"),
        F.when(F.expr("at DIV width") == split_id("height"), F.col("cells")).alias(
            "cells"
        ),
    )


def _find_links(
    probes: DataFrame, search: SearchConfig, one_way: bool = True
) -> DataFrame:
    return repartition_by_keys(_split_into_tiles(probes, search), "tile").mapInArrow(
        partial(_verify_candidates, threshold=search.threshold, one_way=one_way),
        "node bigint, other bigint, links bigint",
    )


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, l2_normalize(
            vectors.take(rows).flatten().to_numpy().reshape(len(rows), dim)
        )


def _route_batches(
    batches: Iterable[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in _group_by_dimension(batch["embedding"]):
            routes = _compute_routes(
                index.value, vectors, batch["side"].to_numpy()[rows]
            )
            yield batch.take(rows).append_column("route", routes)


def _compute_routes(
    index: MultiIndex, vectors: np.ndarray, grid_sizes: np.ndarray
) -> pa.ListArray:
    """Return the groups each vector is sent to, in a square grid with side `grid_sizes[i]`."""
    row_ids, cells = index.visits(vectors)
    groups = index.groups(cells, grid_sizes[row_ids])
    home_idx = find_run_starts(row_ids)[row_ids]
    # Between two groups, send from the lower if their difference is even, otherwise from the higher.
    group_delta = groups - groups[home_idx]
    order = np.lexsort((groups, row_ids))
    order = order[((group_delta == 0) | (group_delta % 2 == (group_delta < 0)))[order]]
    starts = find_run_starts(row_ids[order], groups[order])
    first_idx = order[starts]
    columns = {
        "group": groups[first_idx],
        "home": pa.array(cells[home_idx[first_idx]], mask=group_delta[first_idx] != 0),
        "cells": build_list_array(np.append(starts, len(order)), cells[order]),
    }
    probes = pa.record_batch(columns).to_struct_array()
    return build_list_array(
        np.append(find_run_starts(row_ids[first_idx]), len(first_idx)), probes
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], threshold: float, one_way: bool
) -> Iterator[pa.RecordBatch]:
    tiles = group_batches_by_key(batches, "tile")
    return coalesce_batches(
        (_find_tile_links(tile, threshold, one_way) for tile in tiles), count=16
    )


def _find_tile_links(
    tile: pa.RecordBatch, threshold: float, one_way: bool
) -> pa.RecordBatch:
    """Return each linked `node` with its `links` count and its component root in the tile (`other`).

    With `one_way`, a match counts for both nodes, and within a group the smaller node is the query.
    """
    vectors = tile["embedding"].flatten().to_numpy().reshape(len(tile), -1)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    is_remote = ~tile["local"].to_numpy(zero_copy_only=False)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, indexed in _iter_candidate_blocks(tile):
        is_match = (
            l2_normalize(vectors[queries]) @ l2_normalize(vectors[indexed]).T
            >= threshold
        )
        if one_way:
            is_match &= (
                np.less.outer(nodes[queries], nodes[indexed]) | is_remote[queries, None]
            )
            link_counts[indexed] += copies[queries] @ is_match
        else:
            is_match &= np.not_equal.outer(nodes[queries], nodes[indexed])
        link_counts[queries] += is_match @ copies[indexed]
        left, right = np.nonzero(
            is_match & np.not_equal.outer(roots[queries], roots[indexed])
        )
        if len(left):
            roots = find_component_roots(
                roots[queries[left]], roots[indexed[right]], len(tile)
            )[roots]
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_candidate_blocks(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell, yield every pairing of a block of query rows with a block of indexed rows."""

    def group_by_cell(rows: np.ndarray, cells: pa.Array) -> dict[int, list[np.ndarray]]:
        order = np.argsort(cells, kind="stable")
        rows, cells = rows[order], cells.to_numpy()[order]
        return {
            cells[start]: np.array_split(
                rows[start:stop], -((start - stop) // _BLOCK_ROWS)
            )
            for start, stop in pairwise([*find_run_starts(cells), len(cells)])
        }

    query_rows, _ = expand_counts(tile["cells"].value_lengths().fill_null(0).to_numpy())
    query_blocks = group_by_cell(query_rows, tile["cells"].flatten())
    indexed_blocks = group_by_cell(
        np.flatnonzero(tile["home"].is_valid()), tile["home"].drop_null()
    )
    for cell in query_blocks.keys() & indexed_blocks.keys():
        yield from product(query_blocks[cell], indexed_blocks[cell])
