"""Tests for DartMinHash, connected components and near-duplicate detection against brute force."""

import random
from collections import Counter
from itertools import combinations, groupby, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    component_roots,
    replace_random_words,
)
from tests.support import create_df, read_input_rows, collect_sorted_tuples
from wardlens.llm import darts, queries
from wardlens.llm import near_copies as operator
from wardlens.llm.components import connected_components, update_components
from wardlens.llm.near_copies import SimilarityConfig, near_copies
from wardlens.llm.prefix_filter import (
    LEFT,
    RIGHT,
    find_candidate_prefixes,
    assign_join_tiles,
)

CLUSTER_COLUMNS = ("doc_id", "class_id", "kept")


def jaccard_matrix(texts):
    def count_shingles(words):
        return Counter(
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )

    def jaccard(a, b):
        intersection = sum(
            min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys()
        )
        return intersection and intersection / (a.total() + b.total() - intersection)

    shingle_counts = [count_shingles(text.lower().split()) for text in texts]
    return np.array([[jaccard(a, b) for b in shingle_counts] for a in shingle_counts])


def brute_force_clusters(texts):
    roots = component_roots(jaccard_matrix(texts) >= 0.8)
    return [(doc_id, root, doc_id == root) for doc_id, root in enumerate(roots)]


def test_weighted_jaccard_handles_repeated_shingles_and_short_texts():
    texts = [
        "a b",
        "A \n B",
        "a b c",
        "b a",
        "a b c d e " * 9,
        "a b c d e " * 5,
        "a b c d e",
    ]
    actual = darts.weighted_jaccard(
        darts.build_shingles(pa.array(texts), 5), columns_at_a_time=3
    )
    assert actual == pytest.approx(jaccard_matrix(texts))


@pytest.mark.parametrize("size", [2, 40, 9000])
def test_signature_collision_rate_approximates_weighted_jaccard(size):
    weights = np.random.default_rng(size).exponential(1.5, (2, size))
    elements = darts.mix64(np.arange(1, size + 1, dtype=np.uint64))
    sets = darts.WeightedSets(
        2, np.repeat([0, 1], size), np.tile(elements, 2), weights.ravel()
    )
    signature_a, signature_b = darts.signatures(sets, 4000)
    expected_similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(
        expected_similarity, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(["one", "", random_text(3000, 0), random_text(40, 1)])
    unbatched = [
        darts.signatures(darts.build_shingles(texts[i : i + 1], 5), 125)[0]
        for i in range(4)
    ]
    assert (darts.signatures(darts.build_shingles(texts, 5), 125) == unbatched).all()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (7000, 7000),
    ]
    components_df = connected_components(
        create_df(spark, "node bigint, other bigint", edges)
    )
    assert dict(collect_sorted_tuples(components_df)) == dict.fromkeys(
        range(-19, 20), -20
    ) | dict.fromkeys([*range(101, 130), 999], 100)


def test_new_edges_merge_existing_components(spark):
    components_df = create_df(
        spark, "node bigint, root bigint", [(3, 2), (4, 2), (6, 5), (9, 8)]
    )
    edges_df = create_df(
        spark, "node bigint, other bigint", [(4, 6), (3, 4), (3, 7), (9, 8), (10, 11)]
    )
    assert collect_sorted_tuples(update_components(components_df, edges_df)) == [
        (3, 2),
        (4, 2),
        (5, 2),
        (6, 2),
        (7, 2),
        (9, 8),
        (11, 10),
    ]


def test_clusters_match_brute_force_for_large_buckets_near_threshold(spark):
    base = random_text(150, 0)
    passage = random_text(60, 1)
    chain = [random_text(200, 2)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 3, seed))
    near_misses = [replace_random_words(base, 5, seed) for seed in range(100, 130)]
    texts = [
        *near_misses,
        *(
            replace_random_words(text, 2, seed)
            for seed, text in enumerate(near_misses[::3], start=200)
        ),
        *(replace_random_words(base, 1, seed) for seed in range(60)),
        *(f"{passage} {random_text(12, seed)}" for seed in range(300, 340)),
        *random.Random(0).sample(chain, len(chain)),
        *("a b c d e f g h i", "a b c d e f g h", "a b c d e f g"),
    ]
    result_df = near_copies(
        documents(spark, enumerate(texts)), SimilarityConfig(tile_bytes=1 << 16)
    )
    assert collect_sorted_tuples(result_df, *CLUSTER_COLUMNS) == brute_force_clusters(
        texts
    )
    similarities = jaccard_matrix(texts)
    for doc_id, linked_id, score in collect_sorted_tuples(
        result_df.filter("NOT kept"), "doc_id", "linked_id", "similarity"
    ):
        assert (
            doc_id != linked_id
            and score == pytest.approx(similarities[doc_id, linked_id])
            and score >= 0.8
        )


def test_join_tiles_cover_similar_cross_cluster_pairs_without_duplicates(spark):
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(offset, offset + 30), rng.randint(22, 30)), -node - 1}
        for node, offset in enumerate(rng.choices((0, 3, 100), k=150))
    ]
    sets += [{500, 501, 502, 503}, {500, 501, 502, 503, 504}]
    roots = [0 if node < 50 else node for node in range(len(sets))]
    rows = [
        (node, 1, roots[node], node, list(elements))
        for node, elements in enumerate(sets)
    ]
    schema = "node bigint, bytes int, root bigint, set bigint, elements array<bigint>"
    tiles_df = assign_join_tiles(
        find_candidate_prefixes(create_df(spark, schema, rows), 0.8, tile_bytes=10)
    )
    pair_counts = Counter()
    for _, tile in groupby(
        collect_sorted_tuples(tiles_df, "tile", "side", "node"), lambda row: row[0]
    ):
        pairs = product(list(tile), repeat=2)
        pair_counts.update(
            {
                frozenset((a[2], b[2]))
                for a, b in pairs
                if a[1] != RIGHT and b[1] != LEFT
            }
        )
    similar_pairs = {
        frozenset((a, b))
        for a, b in combinations(range(len(sets)), 2)
        if roots[a] != roots[b]
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    }
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= set(pair_counts)
        and max(pair_counts.values()) == 1
    )


def test_tile_row_count_scales_linearly_for_templated_pages(spark, monkeypatch):
    tile_row_counts = []
    original_stored = operator.stored

    def store_and_count(df, name):
        df = original_stored(df, name)
        tile_row_counts[-1] += df.count() if name == "tiles" else 0
        return df

    monkeypatch.setattr(operator, "stored", store_and_count)
    template = random_text(160, 0)
    for num_docs in (1000, 4000):
        tile_row_counts.append(0)
        rows = [
            (n, f"{template} {random_text(25 + n % 16, n)}")
            for n in range(1, num_docs + 1)
        ]
        assert near_copies(documents(spark, rows)).filter("NOT kept").isEmpty()
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows(10)
    rows += [(1, replace_random_words(rows[4][1], 100, 0)), (None, rows[3][1])]
    assert collect_sorted_tuples(
        near_copies(documents(spark, rows)), "doc_id", "class_id", "kept"
    ) == [
        *[
            (1, 1, True),
            (10, 10, True),
            (11, 10, False),
            (12, 12, True),
            (13, 13, True),
        ],
        *[(14, 1, False), *[(15, 15, True)] * 3, (None, 13, False), (None, None, True)],
    ]


def test_minhash_dedup_query_matches_brute_force(spark, small_dir):
    rows = sorted(
        read_input_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    actual = collect_sorted_tuples(
        queries.minhash_dedup(spark, small_dir), *CLUSTER_COLUMNS
    )
    assert actual == brute_force_clusters([row["text"] for row in rows])
