"""Prefix filtering to generate candidate pairs for a Jaccard similarity join (Xiao et al., 2008).

When each set's elements are sorted by ascending frequency, two similar sets must share an element
in a short prefix, because the rest of their overlap follows their first common element. Sets are
therefore joined only on their rarest elements, subject to a size filter. There are no false
negatives, and pages that share only boilerplate are never compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.frames import stored, join_aggregate

# A tile compares the sets on its left with those on its right.
LEFT, BOTH_SIDES, RIGHT = -1, 0, 1

# Prevents rounding errors from excluding a pair that is exactly at the threshold.
_THRESHOLD_SLACK_FACTOR = 1 - 1e-9


def find_candidate_prefixes(
    sets: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return the prefix elements on which sets from different classes may need to be joined.

    `sets` has one row per `set`, with its `node`, the `root` of its class, its size in `bytes` and
    its distinct `elements`. Each node is assigned one `part`: a hash partition, of roughly
    `tile_bytes`, of the largest group it belongs to. `stranger` flags nodes outside the largest
    class for that element.
    """
    prefixes = stored(
        _explode_prefixes(sets, threshold * _THRESHOLD_SLACK_FACTOR), "prefixes"
    )
    class_stats = prefixes.groupBy("element", "root").agg(
        F.sum("bytes").alias("bytes"),
        # The smaller set of a similar pair must also pass the size filter for its own size.
        F.min(F.when(F.col("size") <= F.col("reach"), F.col("size"))).alias("smallest"),
    )
    element_stats = class_stats.groupBy("element").agg(
        F.count("*").alias("classes"),
        F.max(F.struct("bytes", "root"))["root"].alias("largest"),
        F.sum("bytes").alias("crowd"),
        F.min("smallest").alias("smallest"),
    )
    cross_class = join_aggregate(
        prefixes, element_stats.filter("classes > 1").dropna(), "element"
    )
    largest_group = F.max(F.struct("crowd", "element")).over(Window.partitionBy("node"))
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("home.crowd") / tile_bytes))
    candidates = cross_class.filter("smallest <= reach").withColumn(
        "home", largest_group
    )
    return stored(
        candidates.select(
            "element",
            "node",
            "size",
            "reach",
            F.xxhash64("home.element", salt).alias("part"),
            (F.col("root") != F.col("largest")).alias("stranger"),
        ),
        "contested",
    )


def assign_join_tiles(prefixes: DataFrame) -> DataFrame:
    """Assign each `node` to tiles (pairs of partitions) and sides so no pair is compared twice.

    A node is paired with a partition only if it may contain a match on some element. An element's
    largest class is matched only against other classes, so its size does not multiply the work.
    """
    partition_bounds = prefixes.groupBy(
        "element", "stranger", F.col("part").alias("other")
    ).agg(F.min("size").alias("smallest"), F.max("reach").alias("farthest"))
    probe_flag = F.explode(F.expr("if(stranger, array(true, false), array(true))"))
    return (
        prefixes.withColumn("stranger", probe_flag)
        .join(partition_bounds, ["element", "stranger"])
        .filter("smallest <= reach AND size <= farthest")
        .select(
            F.xxhash64(F.least("part", "other"), F.greatest("part", "other")).alias(
                "tile"
            ),
            F.expr(
                f"if(part < other, {LEFT}, if(part > other, {RIGHT}, {BOTH_SIDES})) AS side"
            ),
            "node",
        )
        .distinct()
    )


def _explode_prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Emit a row per prefix `element`, with the maximum size (`reach`) of a match starting there."""
    exploded = sets.select("set", F.explode("elements").alias("element"))
    shared = join_aggregate(
        exploded, exploded.groupBy("element").count().filter("count > 1"), "element"
    )
    # Elements unique to one set sort first and cannot match, so they are omitted.
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "element")))["element"]
    sorted_sets = shared.groupBy("set").agg(by_frequency.alias("shared"))
    set_sizes = sets.select(
        "set", "node", "root", "bytes", F.size("elements").alias("size")
    )
    prefix_length = F.size("shared") - F.ceil(threshold * F.col("size")).cast("int") + 1
    prefix = F.posexplode(
        F.slice("shared", 1, F.greatest(prefix_length, F.lit(0)))
    ).alias("at", "element")
    prefix_rows = sorted_sets.join(set_sizes, "set").select(
        *set_sizes.columns, F.size("shared").alias("sharing"), prefix
    )
    max_match_size = (F.col("sharing") - F.col("at")) * (1 + 1 / threshold) - F.col(
        "size"
    )
    return prefix_rows.select(
        "element", "node", "root", "bytes", "size", max_match_size.alias("reach")
    )
