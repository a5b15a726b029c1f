"""Mix sources to target weights by capped water-filling, using only Spark SQL functions.

Each source is allocated a share of the word budget proportional to its weight, capped at
`max_epochs` times its size. Every document is included once per full epoch of its source. For the
fractional epoch, documents are sampled in a seeded random order for as long as doing so brings the
source closer to its target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import stored, text_or_empty
from wardlens.operators.ranking import number_rows
from wardlens.runtime import broadcast_if_small, create_local_relation

WORD = r"[^\x20\x09-\x0D]+"

# The cutoff search resolves _BIN_BITS hash bits per pass, until at most _SORTED_ROWS rows per
# source are left to sort.
_BIN_BITS = 8
_SORTED_ROWS = 4096
_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight, where missing sources get 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. `budget` is a multiple of
    the corpus size.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies` per row.

    Each source ends up within half a document of its target. If all sources are capped, the
    remaining budget is unused. Null or empty texts have size 0, texts are never truncated, and
    sources of size 0 get no copies. A null source is treated like any other. Rows with the same id
    (including null) and the same text are sampled together. Other columns are ignored, and empty
    input gives empty output.
    """
    sizes = _compute_document_sizes(docs, recipe.seed)
    planned = _join_on_source(sizes, _compute_quotas(sizes, recipe))
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", _copies_column()
    )


def mix_sources(docs: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return each row of `docs`, with all columns, repeated as many times as `plan_mix` specifies."""
    rows = docs.select(_source_column(), _draw(recipe.seed), F.struct("*").alias("row"))
    planned = _join_on_source(
        rows, _compute_quotas(_compute_document_sizes(docs, recipe.seed), recipe)
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies_column()))
    ).select("row.*")


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _draw(seed: int) -> Column:
    """Return a pseudorandom sort key that is stable across partitionings and task retries."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), text_or_empty()).alias(
        "draw"
    )


def _copies_column() -> Column:
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return (F.col("epochs") + extra_copy).cast("int").alias("copies")


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
    return stored(
        docs.select("doc_id", _source_column(), word_count, _draw(seed)), "sizes"
    )


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join `rows` to a lookup table with one row per source, using null-safe equality."""
    lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), _BROADCAST_SOURCES
    )
    return rows.join(lookup, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _assign_source_weights(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(recipe.weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in recipe.weights.items()]
        weights = create_local_relation(
            sizes.sparkSession, weight_rows, "name string, weight double"
        )
        joined = sources.join(
            weights, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return stored(joined.drop("name").fillna({"weight": 0.0}), "sources")
    weight_index = ((F.col("posicao") - 1) % len(recipe.weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in recipe.weights]), weight_index)
    numbered = number_rows(sources, F.asc_nulls_last("source"))
    return stored(
        numbered.select("source", "source_size", weight.alias("weight")), "sources"
    )


def _compute_targets(sources: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Add each source's `target`, raising words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(recipe.max_epochs)
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        totals = sources.agg(
            F.count_if(is_capped).alias("clamped"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "clamped_words"
            ),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.clamped <= num_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        remaining_budget = (
            recipe.budget * totals.words - recipe.max_epochs * totals.clamped_words
        )
        words_per_weight = max(words_per_weight, remaining_budget / totals.open_weight)
        num_capped = totals.clamped


def _compute_quotas(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each source's `target`, full `epochs` and `last_draw` cutoff for an extra copy."""
    targets = _compute_targets(
        _assign_source_weights(sizes, recipe), recipe
    ).selectExpr("*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs")
    shortfalls = targets.selectExpr(
        "source", "target - epochs * source_size AS missing"
    )
    cutoffs = _find_cutoff_draws(
        sizes, shortfalls.filter("missing > 0")
    ).withColumnRenamed("source", "name")
    quotas = targets.join(cutoffs, F.col("source").eqNullSafe(F.col("name")), "left")
    return stored(quotas.drop("name", "weight"), "quotas")


def _find_cutoff_draws(sizes: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Find the `draw` at which each source's cumulative size is closest to its `missing` words."""
    candidates = _find_cutoff_bins(sizes, shortfalls)
    draws = candidates.groupBy("source", "split_bin", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    cutoff = F.expr(
        "if(missing > 0 AND size <= 2 * missing, draw, try_subtract(split_bin, 1))"
    )
    return (
        _subtract_running_size(draws)
        .groupBy("source")
        .agg(F.max(cutoff).alias("last_draw"))
    )


def _find_cutoff_bins(sizes: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Return each source's rows in the bin where its cumulative size reaches `missing`.

    `split_bin` is the bin's lower bound on `draw`. Each pass sums the sizes into 256 bins and
    narrows the search to one of them, so a task shuffles at most 256 partial sums per source,
    regardless of the source's size.
    """
    candidates = _join_on_source(sizes, shortfalls)
    for shift in reversed(range(0, 64, _BIN_BITS)):
        bin_start = F.col("draw").bitwiseAND(-1 << shift)
        bins = candidates.groupBy("source", "missing", bin_start.alias("draw")).agg(
            F.sum("size").alias("size"), F.count("*").alias("members")
        )
        cutoff_bins = _subtract_running_size(bins).filter(
            "missing > 0 AND missing <= size"
        )
        cutoff_bins = stored(
            cutoff_bins.drop("size").withColumnRenamed("draw", "split_bin"), "bins"
        )
        candidates = _join_on_source(sizes, cutoff_bins).filter(
            bin_start == F.col("split_bin")
        )
        if cutoff_bins.filter(F.col("members") > _SORTED_ROWS).isEmpty():
            break
    return candidates


def _subtract_running_size(table: DataFrame) -> DataFrame:
    """Subtract the total `size` of the source's preceding rows, in `draw` order, from `missing`."""
    window = (
        Window.partitionBy("source")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_size = F.sum("size").over(window) - F.col("size")
    return table.withColumn("missing", F.col("missing") - preceding_size)
