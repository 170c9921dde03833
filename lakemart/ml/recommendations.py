"""Product recommendations based on association rules and purchase history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.cooccurrence import (
    get_basket_members,
    count_item_support,
    find_weighted_partners,
)
from lakemart.operators.groups import per_key
from lakemart.operators.running import (
    sum_before,
    top_per_group,
    with_running_aggregates,
)
from lakemart.storage.scratch import materialize

# Thresholds for a rule A -> B: weighted support (baskets with both) and confidence (their share of baskets with A).
RULE_MIN_BASKETS = 1.5
RULE_MIN_CONFIDENCE = 0.05
# Baskets with up to this many partners per product have weight 1. Larger ones split this total among the partners.
FULL_WEIGHT_PARTNERS = 6
# Pseudo-count of baskets containing only A. Smooths confidence so that it isn't overestimated for rare products.
RULE_PRIOR_BASKETS = 10
# Fallback score of the most popular product when no rule applies. Lower than the score of the weakest rule.
POPULARITY_SCORE = 0.01
# Fixed-point scale. Summing integer millionths makes scores independent of summation order.
_MILLION = 10**6


def recommend_products(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` products among those purchased only by other customers.

    ``purchases`` has ``order_id``, ``customer_id`` and ``product_id``. A product's score sums the confidence of
    every rule that recommends it, weighted by how often the customer bought the antecedent, plus a small
    popularity bonus. The result is exact without a cross join of customers and products: a product with no
    matching rule can only qualify if it is among the most popular ones the customer hasn't purchased.
    """
    purchases = materialize(purchases.select("order_id", "customer_id", "product_id"))
    purchase_counts = purchases.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("times")
    )
    buyer_counts = purchase_counts.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    by_popularity = with_running_aggregates(
        buyer_counts, [F.desc("buyers"), "product_id"], ahead=sum_before(F.lit(1))
    )
    ranks = materialize(
        by_popularity.select("product_id", (F.col("ahead") + 1).alias("rank"))
    )
    purchased = materialize(purchase_counts.join(ranks, "product_id"))

    rules = mine_association_rules(purchases).join(
        ranks.toDF("leads_to", "suggested"), "leads_to"
    )
    rule_score = (F.col("times") * F.floor(F.col("confidence") * _MILLION)).alias(
        "evidence"
    )
    matches = purchased.join(rules, "product_id").select(
        "customer_id", F.col("suggested").alias("rank"), rule_score
    )
    candidates = matches.unionByName(
        _get_popular_candidates(purchased, count).withColumn("evidence", F.lit(0))
    )
    exclusions = purchased.select("customer_id", "rank", F.lit(True).alias("is_owned"))
    score = F.sum("evidence") / _MILLION + POPULARITY_SCORE / F.col("rank")
    scored = (
        candidates.unionByName(exclusions, allowMissingColumns=True)
        .groupBy("customer_id", "rank")
        .agg(F.when(F.count("is_owned") == 0, score).alias("score"))
        .filter(F.isnotnull("score"))
    )
    top_candidates = top_per_group(
        scored, ["customer_id"], [F.desc("score"), "rank"], count
    )
    return top_candidates.join(ranks, "rank").select(
        "customer_id", "position", "product_id", "score"
    )


def mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Return association rules ``product_id`` -> ``leads_to`` with their ``confidence``.

    Baskets weighted below the minimum confidence can't produce a rule on their own, however often they occur. Their
    pairs are never enumerated, and no product has more than ``FULL_WEIGHT_PARTNERS / RULE_MIN_CONFIDENCE`` rules.
    """
    members = get_basket_members(purchases, "order_id", "product_id")
    weight = F.least(
        F.floor(FULL_WEIGHT_PARTNERS * _MILLION / (F.col("size") - 1)), F.lit(_MILLION)
    )
    support = materialize(count_item_support(members))
    denominator = (F.col("support") + RULE_PRIOR_BASKETS) * _MILLION
    min_weight = F.greatest(
        RULE_MIN_CONFIDENCE * denominator, F.lit(RULE_MIN_BASKETS * _MILLION)
    ).alias("needed")
    size_cutoff = math.ceil(FULL_WEIGHT_PARTNERS / RULE_MIN_CONFIDENCE) + 1
    rules = find_weighted_partners(
        members, weight, support.select("item", min_weight), size_cutoff
    ).join(support, "item")
    return rules.select("item", "partner", F.col("weight") / denominator).toDF(
        "product_id", "leads_to", "confidence"
    )


def _get_popular_candidates(purchased: DataFrame, count: int) -> DataFrame:
    """Return candidate popularity ranks that include each customer's top ``count`` unpurchased products.

    Each such rank is at most ``count`` positions after the start of the ranking or a purchased rank. Each purchased
    row therefore emits only the next few ranks, which avoids collecting a customer's full history into one row.
    """
    rank_limits = per_key(
        purchased, ["customer_id"], (F.count("*") + count).alias("last_rank")
    )
    within_limit = purchased.join(rank_limits, "customer_id").filter(
        F.col("rank") < F.col("last_rank")
    )
    starts = within_limit.select(*rank_limits.columns, "rank").unionByName(
        rank_limits.withColumn("rank", F.lit(0))
    )
    next_ranks = F.sequence(
        F.col("rank") + 1, F.least(F.col("rank") + count, "last_rank")
    )
    return starts.select("customer_id", F.explode(next_ranks).alias("rank"))
