"""Helpers for building small test corpora. All texts, names and credentials are synthetic."""

import hashlib
import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators also use for their output and intermediate columns.
CLASHING_COLUMNS = "size draw kept row spans score bucket node key copies count target token_ids".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    return create_df(spark, schema, rows).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def random_text(
    words: int, seed: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a text of random words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a null id, and a duplicate row and id."""
    texts = [
        None,
        "",
        " \n\t",
        "𝄞 ß 中文 \x00",
        random_text(60_000, first_id),
        random_text(30, first_id + 1),
    ]
    rows = list(enumerate(texts, start=first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(30, first_id + 2)),
        (None, random_text(30, first_id + 3)),
    ]


def sha256(text: str | bytes | None) -> str:
    return hashlib.sha256(
        text if isinstance(text, bytes) else (text or "").encode()
    ).hexdigest()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching `tests.support.collect_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def listed(spans: Iterable[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_neighbor_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(roots, min_neighbor_roots)
    return roots.tolist()
