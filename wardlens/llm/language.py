"""Language identification using prediction by partial matching (PPM, method C with exclusion).

Each language has a tree of byte contexts up to a maximum order. A byte is encoded in the longest
context in which it was observed, after an escape from each longer one. The model is not updated
during encoding, and the language with the shortest code length is predicted.

Each tree is built by a Spark task and written to a file. Scoring tasks load one tree at a time, so
executor and driver memory do not grow with the number of languages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.arrays import flatten_texts, find_run_starts
from wardlens.llm.frames import lean_actions, let, text_or_empty, select_texts
from wardlens.llm.side_files import read_shared, distribute_files
from wardlens.runtime import broadcast_if_small
from wardlens.sources.files import create_scratch_dir

UNDETERMINED = "und"

_VERDICT = "lang_pred string, score double, bits_per_byte double"
_TREES = "lang string, order int, levels array<binary>"
_CHUNK_BYTES = 2 << 20
_MAX_ORDER = 6


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a context tree, stored as sorted keys with their cost in bits.

    A key is a marker bit followed by the context bytes and, for `grams`, the predicted byte.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The static PPM model of one language."""

    levels: list[_TreeLevel]

    @classmethod
    def grow(cls, grams: np.ndarray, counts: np.ndarray, order: int) -> "ContextTree":
        """Build the tree from n-gram counts, where each byte is counted in its longest context."""
        tree = cls([])
        for depth in range(order + 1):
            has_context = grams >= 1 << 8 * (depth + 1)
            keys, inverse = np.unique(
                _truncate_context(grams[has_context], depth), return_inverse=True
            )
            if len(keys) == 0:
                break
            tree.levels.append(
                tree._level(keys, np.bincount(inverse, counts[has_context]))
            )
        return tree

    @classmethod
    def unpack(cls, packed: pa.BinaryArray) -> "ContextTree":
        """Deserialize a tree from the byte strings produced by `pack`."""
        dtypes = cycle((np.int64, np.float64))
        arrays = [
            np.frombuffer(blob.as_buffer(), dtype)
            for blob, dtype in zip(packed, dtypes)
        ]
        num_fields = len(_TreeLevel._fields)
        return cls(
            [
                _TreeLevel(*arrays[i : i + num_fields])
                for i in range(0, len(arrays), num_fields)
            ]
        )

    def pack(self) -> list[bytes]:
        return [array.tobytes() for level in self.levels for array in level]

    def _level(self, grams: np.ndarray, counts: np.ndarray) -> _TreeLevel:
        starts = find_run_starts(grams >> 8)
        num_distinct = np.diff(starts, append=len(grams))
        total = np.add.reduceat(counts, starts) + num_distinct
        # After an escape, bytes seen in this context are excluded from the shorter one. The excluded
        # probability mass is the same for every byte, so it is folded into the escape probability.
        excluded_mass = np.add.reduceat(2.0 ** -self.code_lengths(grams), starts)
        escape_prob = num_distinct / total / (1 - excluded_mass)
        gram_bits = np.log2(np.repeat(total, num_distinct) / counts)
        return _TreeLevel(grams, gram_bits, grams[starts] >> 8, -np.log2(escape_prob))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.ones(len(grams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            candidates = np.flatnonzero(pending & (grams >= 1 << 8 * (depth + 1)))
            keys = _truncate_context(grams[candidates], depth)
            indices, gram_found = _lookup_keys(level.grams, keys)
            bits[candidates[gram_found]] += level.gram_bits[indices[gram_found]]
            pending[candidates[gram_found]] = False
            indices, context_found = _lookup_keys(
                level.contexts, keys[~gram_found] >> 8
            )
            bits[candidates[~gram_found][context_found]] += level.escape_bits[
                indices[context_found]
            ]
        return bits + 8 * pending


@dataclass(frozen=True)
class LanguageModel:
    """Maps each language, in alphabetical order, to the shared file holding its context tree."""

    trees: dict[str, str]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        data, bounds = flatten_texts(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for start in range(0, len(data), _CHUNK_BYTES):
            grams = pc.dictionary_encode(
                _encode_ngrams(data, bounds, start, self.order)
            )
            distinct = grams.dictionary.to_numpy()
            indices = grams.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(distinct)
            costs = np.empty(len(distinct))
            chunk_bounds = np.clip(bounds - start, 0, len(grams))
            chunk_rows = np.flatnonzero(np.diff(chunk_bounds))
            for column, file in enumerate(self.trees.values()):
                tree = ContextTree.unpack(read_shared(file)["levels"][0].values)
                costs[sort_order] = tree.code_lengths(distinct[sort_order])
                bits[chunk_rows, column] += np.add.reduceat(
                    costs[indices], chunk_bounds[chunk_rows]
                )
        return bits


def fit(
    labelled: DataFrame,
    order: int = 4,
    rows_per_language: int = 2000,
    path: str | None = None,
) -> LanguageModel:
    """Train a model on the full `text` of a sample of the rows with a non-null `lang`.

    About `rows_per_language` rows are sampled per language (all of them if there are fewer),
    independently of partitioning. No n-grams are pruned, and languages whose texts are all null or
    empty are skipped. The trees are written to the new directory `path` for use with `load`, or by
    default to a scratch directory that lasts until Spark stops.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    rows = labelled.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    rows = rows.filter("lang IS NOT NULL")
    hash_bucket = F.pmod(F.xxhash64("doc_id", "text"), F.col("count"))
    sample = rows.join(broadcast_if_small(rows.groupBy("lang").count()), "lang")
    sample = sample.filter(hash_bucket < rows_per_language).select("lang", "text")
    counts = (
        sample.mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    gram_counts = F.collect_list(F.struct("gram", "count")).alias("seen")
    trees = (
        counts.groupBy("lang")
        .agg(gram_counts)
        .mapInArrow(partial(_build_context_trees, order=order), _TREES)
    )
    spark = labelled.sparkSession
    path = path or f"{create_scratch_dir(spark, 'languages')}/trees"
    with lean_actions(spark):
        trees.write.options(maxRecordsPerFile=1, compression="none").parquet(path)
    return load(spark, path)


def load(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model that `fit` saved at `path`, reading only its metadata and not the trees."""
    metadata = (
        spark.read.schema(_TREES)
        .parquet(path)
        .select("lang", "order", "_metadata.file_path")
    )
    rows = sorted(metadata.collect())
    files = distribute_files(spark, (row.file_path for row in rows))
    trees = {row.lang: file for row, file in zip(rows, files)}
    return LanguageModel(trees, max((row.order for row in rows), default=0))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its posterior `score` and `bits_per_byte` for every row.

    Predictions use the full text and nothing else. Null texts and texts without letters get `und`
    with score 0, as do all texts if the model has no languages. Ties resolve to the first language.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output.
    """
    predictions = select_texts(docs).select(
        "doc_id", _prediction_column(model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Filter `docs` to the rows whose text is in one of the model's languages.

    A row is dropped if its prediction is `und`, scores below `min_score` or exceeds
    `max_bits_per_byte`. If the model has no languages, only texts without letters are dropped.
    """
    if not model.trees:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        let(
            _prediction_column(model),
            lambda prediction: (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte),
        )
    )


def _prediction_column(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_batch(texts, model)

    return F.arrow_udf(predict, _VERDICT)(text_or_empty())


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1, initial=np.inf)
    scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
        model.trees
    )
    best_index = np.full(len(texts), len(model.trees))
    score = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if scorable.any():
        best_index[scorable] = bits[scorable].argmin(axis=1)
        score[scorable] = 1 / np.exp2(min_bits[scorable, None] - bits[scorable]).sum(
            axis=1
        )
        bits_per_byte[scorable] = (
            min_bits[scorable] / np.diff(flatten_texts(texts)[1])[scorable]
        )
    labels = pa.array([*model.trees, UNDETERMINED]).take(best_index)
    columns = [labels, score, pa.array(bits_per_byte, mask=~scorable)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            data, bounds = flatten_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for start in range(0, len(data), _CHUNK_BYTES):
                grams, counts = np.unique(
                    _encode_ngrams(data, bounds, start, order), return_counts=True
                )
                labels = pa.repeat(language, len(grams))
                yield pa.record_batch({"lang": labels, "gram": grams, "count": counts})


def _build_context_trees(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, gram_counts in zip(batch["lang"], batch["seen"]):
            tree = ContextTree.grow(
                *(field.to_numpy() for field in gram_counts.values.flatten()), order
            )
            yield pa.record_batch(
                {
                    "lang": [language],
                    "order": np.int32([order]),
                    "levels": [tree.pack()],
                }
            )


def _encode_ngrams(
    data: np.ndarray, bounds: np.ndarray, start: int, order: int
) -> np.ndarray:
    """Return the n-gram key of each byte in a chunk, truncating contexts at text boundaries."""
    size = min(_CHUNK_BYTES, len(data) - start)
    padded = np.concatenate(
        [np.zeros(7, np.uint8), data[max(0, start - 7) : start + size]]
    )
    windows = np.ndarray(size, ">i8", padded[-size - 7 :], strides=1)
    grams = _truncate_context(windows.astype(np.int64), order)
    for depth in range(order):
        positions = (bounds[:-1] + depth)[np.diff(bounds) > depth] - start
        positions = positions[(positions >= 0) & (positions < size)]
        grams[positions] = _truncate_context(grams[positions], depth)
    return grams


def _truncate_context(grams: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each n-gram's context to its last `depth` bytes."""
    marker = 1 << 8 * (depth + 1)
    return grams & (marker - 1) | marker


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return indices, keys[indices] == queries
