"""Exact item co-occurrence counts for baskets of any size.

Pairs are enumerated only within bounded tiles of items, and not at all for extremely large baskets. Each
item defers a few of its largest oversized baskets, and co-occurrences in those baskets are counted by
intersecting the two items' short lists of deferred baskets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.groups import per_key
from lakemart.operators.partitioning import repartition_for_fan_out
from lakemart.operators.running import top_per_group
from lakemart.storage.scratch import materialize

# Maximum average number of items collected into one row. Larger baskets are oversized and are split into tiles.
TILE_SIZE = 256
# Deferring fewer baskets than allowed only enumerates more pairs; the counts are unaffected.
MAX_DEFERRED_BASKETS = 32
# A basket dominates another if it is at least this many times as large.
_SIZE_SKEW_FACTOR = 4


def get_basket_members(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return the distinct non-null ``(basket, item)`` pairs with ``size``, the basket's item count.

    Baskets of up to ``TILE_SIZE`` rows are aggregated in one shuffle. Larger ones stay distributed across tasks.
    """
    lines = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    large_baskets = materialize(
        lines.groupBy("basket").count().filter(F.col("count") > TILE_SIZE)
    )
    by_basket = lines.join(large_baskets, "basket", "left_anti").groupBy("basket")
    itemsets = by_basket.agg(F.collect_set("item").alias("items"))
    small = itemsets.select(
        "basket",
        F.explode("items").alias("item"),
        F.size("items").cast("bigint").alias("size"),
    )
    large_lines = lines.join(large_baskets, "basket", "left_semi").distinct()
    large = large_lines.join(
        per_key(large_lines, ["basket"], F.count("*").alias("size")), "basket"
    )
    return materialize(small.unionByName(large))


def count_item_support(members: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``support``, the number of baskets that contain it."""
    return per_key(members, ["item"], F.count("*").alias("support"))


def frequent_pairs(
    members: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose co-occurrence count, ``together``, is at least ``min_support``."""
    # Deferring fewer than min_support baskets guarantees that every frequent pair is enumerated at least once.
    deferred = _get_largest_baskets(
        members, min(min_support - 1, MAX_DEFERRED_BASKETS), tile_size
    ).drop("size")
    pairs = _count_enumerated_pairs(members, deferred, tile_size)
    pair_counts = pairs.select(
        "item_a", "item_b", (F.col("listed") + F.col("set_aside")).alias("together")
    )
    return pair_counts.filter(F.col("together") >= min_support)


def count_neighbours(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the distinct items that co-occur with each ``item`` as ``neighbours``, omitting items with none.

    Items that defer the same oversized baskets form an equivalence class (``kind``) with the same neighbours in those
    baskets. Pairs of classes are enumerated there instead of pairs of items, as a few huge baskets yield few classes.
    """
    is_dominated = F.col("size") * _SIZE_SKEW_FACTOR <= F.max("size").over(
        Window.partitionBy("item")
    )
    largest = _get_largest_baskets(members, MAX_DEFERRED_BASKETS, tile_size).withColumn(
        "is_dwarfed", is_dominated
    )
    deferred = materialize(largest.filter("NOT is_dwarfed").select("basket", "item"))
    direct_pairs = _count_enumerated_pairs(members, deferred, tile_size).filter(
        F.col("set_aside") == 0
    )
    direct_counts = direct_pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item"),
        F.lit(1).alias("neighbours"),
    )
    partial_counts = direct_counts.unionByName(
        _count_deferred_neighbours(deferred, tile_size)
    )
    return partial_counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))


def find_weighted_partners(
    members: DataFrame, weight: Column, thresholds: DataFrame, size_cutoff: int
) -> DataFrame:
    """Return ``(item, partner)`` pairs whose total shared-basket ``weight`` meets the item's ``needed`` threshold.

    ``weight`` is an integer expression of the basket's ``size``. The caller must ensure that baskets with more than
    ``size_cutoff`` items can't meet the threshold on their own. Those baskets are only probed for candidate pairs
    that could still qualify, so the sums are exact even though their pairs are never enumerated.
    """
    weighted = members.filter(F.col("size") > 1).withColumn("weight", weight)
    small, large = (
        weighted.filter(cond)
        for cond in (F.col("size") <= size_cutoff, F.col("size") > size_cutoff)
    )
    pair_weights = (
        _generate_small_basket_pairs(small, "weight")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )
    directed_pairs = pair_weights.select(
        _stack_both_directions("item", "partner"), "weight"
    ).join(thresholds, "item")
    candidates = directed_pairs.join(
        per_key(large, ["item"], F.sum("weight").alias("at_most")), "item", "left"
    )
    candidates = materialize(
        candidates.filter(
            F.col("weight") + F.zeroifnull("at_most") >= F.col("needed")
        ).drop("at_most")
    )

    probes = candidates.drop("weight").join(large, "item")
    matches = probes.join(
        large.select("basket", F.col("item").alias("partner")),
        ["basket", "partner"],
        "left_semi",
    )
    by_pair = candidates.unionByName(matches.select(candidates.columns)).groupBy(
        "item", "partner", "needed"
    )
    return (
        by_pair.agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= F.col("needed"))
        .drop("needed")
    )


def find_frequent_itemsets(
    members: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all itemsets of two or more ``items`` whose support count, ``baskets``, is at least ``min_support``.

    Itemsets grow by one item per pass in ascending support order, so the most frequent items are only looked up, never
    expanded. Each pass is a pair of equi-joins and, unlike an FP-tree, never holds an entire basket in memory.
    """
    support = materialize(
        count_item_support(members).filter(F.col("support") >= min_support)
    )
    members = members.join(support, "item", "left_semi")
    pairs = materialize(
        _order_pair_items_by_support(
            frequent_pairs(members, min_support, tile_size), support
        )
    )

    levels = [pairs]
    occurrences = members.select("basket", F.array("item").alias("items"))
    candidates = materialize(_generate_candidates(pairs, pairs))
    occurrences = _find_supporting_baskets(
        occurrences,
        candidates.select(F.slice("items", 1, 2).alias("items")).distinct(),
        members,
    )
    while not candidates.isEmpty():
        occurrences = materialize(
            _find_supporting_baskets(occurrences, candidates, members)
        )
        itemset_counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(itemset_counts.filter(F.col("baskets") >= min_support))
        candidates = materialize(_generate_candidates(levels[-1], pairs))
    return reduce(DataFrame.unionByName, levels).withColumn(
        "items", F.sort_array("items")
    )


def _get_largest_baskets(members: DataFrame, count: int, tile_size: int) -> DataFrame:
    oversized = members.filter(F.col("size") > tile_size)
    return top_per_group(oversized, ["item"], [F.desc("size"), "basket"], count).drop(
        "position"
    )


def _count_deferred_neighbours(deferred: DataFrame, tile_size: int) -> DataFrame:
    """Count each item's neighbours in baskets that both deferred. A class's ID (``kind``) is its minimum item."""
    basket_lists = deferred.groupBy("item").agg(
        F.sort_array(F.collect_list("basket")).alias("baskets")
    )
    classes = materialize(
        per_key(
            basket_lists,
            ["baskets"],
            F.min("item").alias("kind"),
            F.count("*").alias("items"),
        )
    )
    members = classes.select(
        F.explode("baskets").alias("basket"), F.col("kind").alias("item")
    )
    with_size = members.join(
        per_key(members, ["basket"], F.count("*").alias("size")), "basket"
    )
    class_pairs = (
        _count_enumerated_pairs(with_size, members.limit(0), tile_size)
        .select(_stack_both_directions("own", "kind"))
        .join(classes, "kind")
    )
    counts = class_pairs.select(F.col("own").alias("kind"), "items").union(
        classes.select("kind", F.col("items") - 1)
    )
    totals = per_key(counts, ["kind"], F.sum("items").alias("neighbours"))
    return basket_lists.join(classes.join(totals, "kind"), "baskets").select(
        "item", "neighbours"
    )


def _stack_both_directions(*aliases: str) -> Column:
    return F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(*aliases)


def _count_enumerated_pairs(
    members: DataFrame, deferred: DataFrame, tile_size: int
) -> DataFrame:
    """Count enumerated and deferred co-occurrences for pairs that share a basket not deferred by both items."""
    pairs = _generate_small_basket_pairs(
        members.filter(F.col("size").between(2, tile_size))
    ).unionByName(
        _generate_tiled_pairs(
            members.filter(F.col("size") > tile_size), deferred, tile_size
        )
    )
    pair_counts = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("listed"))
    basket_lists = per_key(deferred, ["item"], F.collect_list("basket").alias("aside"))
    for side in "ab":
        pair_counts = pair_counts.join(
            basket_lists.toDF(f"item_{side}", f"aside_{side}"), f"item_{side}", "left"
        )
    deferred_count = F.zeroifnull(F.array_size(F.array_intersect("aside_a", "aside_b")))
    return pair_counts.select(
        "item_a", "item_b", "listed", deferred_count.alias("set_aside")
    )


def _generate_small_basket_pairs(members: DataFrame, *extra_cols: str) -> DataFrame:
    baskets = members.groupBy("basket", *extra_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select(
        *extra_cols, "items", F.posexplode("items").alias("index", "item_a")
    )
    remaining_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select(
        *extra_cols, "item_a", F.explode(remaining_items).alias("item_b")
    )


def _generate_tiled_pairs(
    members: DataFrame, deferred: DataFrame, tile_size: int
) -> DataFrame:
    tile_count = F.ceil(F.col("size") / tile_size)
    tiles = (
        members.join(
            deferred.withColumn("is_aside", F.lit(True)), ["basket", "item"], "left"
        )
        .groupBy(
            "basket",
            tile_count.alias("tiles"),
            F.pmod(F.xxhash64("item"), tile_count).alias("tile"),
        )
        .agg(
            F.collect_list(F.when(F.col("is_aside").isNull(), F.col("item"))).alias(
                "active"
            ),
            F.collect_list(F.when(F.col("is_aside"), F.col("item"))).alias("passive"),
        )
    )
    target_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile")
    replicated = tiles.filter(F.size("active") > 0).select(
        "basket", F.col("active").alias("visitors"), target_tile
    )
    joined = repartition_for_fan_out(replicated, "basket", "tile").join(
        tiles, ["basket", "tile"]
    )
    partners = F.concat(
        F.filter("active", lambda item: item > F.col("visitor")), F.col("passive")
    )
    pairs = joined.withColumn("visitor", F.explode("visitors")).select(
        "visitor", F.explode(partners).alias("host")
    )
    return pairs.select(
        F.least("visitor", "host").alias("item_a"),
        F.greatest("visitor", "host").alias("item_b"),
    )


def _order_pair_items_by_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            support.toDF(f"item_{side}", f"support_{side}"), f"item_{side}"
        )
    is_ordered = F.col("support_a") <= F.col("support_b")
    items = F.when(is_ordered, F.array("item_a", "item_b")).otherwise(
        F.array("item_b", "item_a")
    )
    return pairs.select(items.alias("items"), F.col("together").alias("baskets"))


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate Apriori candidates ``prefix + [a, b]`` where ``prefix + [a]``, ``prefix + [b]`` and ``[a, b]`` are frequent."""
    successors = pairs.select(
        F.col("items")[0].alias("last"), F.col("items")[1].alias("next")
    )
    extended = itemsets.withColumn("last", F.element_at("items", -1)).join(
        successors, "last"
    )
    sibling = F.array_append(F.slice("items", 1, F.size("items") - 1), F.col("next"))
    candidates = extended.withColumn("sibling", sibling).join(
        per_key(itemsets.select(F.col("items").alias("sibling")), ["sibling"]),
        "sibling",
        "left_semi",
    )
    return candidates.select(F.array_append("items", F.col("next")).alias("items"))


def _find_supporting_baskets(
    prefix_occurrences: DataFrame, itemsets: DataFrame, members: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, among those containing its prefix (all but the last item)."""
    extensions = itemsets.select(
        F.slice("items", 1, F.size("items") - 1).alias("prefix"),
        F.element_at("items", -1).alias("item"),
        "items",
    )
    candidates = prefix_occurrences.withColumnRenamed("items", "prefix").join(
        extensions, "prefix"
    )
    return candidates.join(members, ["basket", "item"], "left_semi").select(
        "basket", "items"
    )
