"""Apriori association rule mining with antecedents of one or two items.

MLlib's FP-growth can't cap itemsets at three items, so a few identical large baskets make it
enumerate all their subsets. Here baskets are pruned to frequent items, whose count is bounded by the
mean basket size divided by the minimum support, and identical baskets are collapsed into one weighted row.
An itemset is extended only with items that form a frequent pair with each of its members.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
)

from tallyward.operators.skew import KeySkewProfile, skew_join, ensure_skew_profile
from tallyward.storage.workspace import materialize


def mine_association_rules(
    df: DataFrame,
    basket: Sequence[str],
    item: str,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Return all rules that meet the `min_baskets` count, `min_support` fraction and `min_confidence` thresholds."""
    basket_items = materialize(df.select(*basket, col(item).alias("item")).distinct())
    total_baskets = basket_items.select(*basket).distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(total_baskets * min_support)
    )
    item_skew = ensure_skew_profile(basket_items, ["item"])

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
    )
    baskets = materialize(
        skew_join(
            basket_items, frequent_items, item_skew, spread_by=basket, how="left_semi"
        )
        .groupBy(*basket)
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )

    def get_frequent_itemsets(candidates: DataFrame, *item_columns: str) -> DataFrame:
        return (
            candidates.groupBy(*item_columns)
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )

    prefixes = _explode_next_item(baskets, "a")
    pairs = materialize(
        get_frequent_itemsets(prefixes.withColumn("b", explode("rest")), "a", "b")
    )
    pair_lookup = pairs.groupBy(col("a").alias("item")).agg(
        collect_list("b").alias("partners")
    )
    pair_prefixes = _prune_infrequent_pairs(
        _explode_next_item(
            _prune_infrequent_pairs(prefixes, "a", pair_lookup, item_skew), "b"
        ),
        "b",
        pair_lookup,
        item_skew,
    )
    triples = get_frequent_itemsets(
        pair_prefixes.withColumn("c", explode("rest")), "a", "b", "c"
    )
    return _build_rules(frequent_items, pairs, triples, total_baskets).filter(
        col("confidence") >= min_confidence
    )


def _explode_next_item(itemsets: DataFrame, item_column: str) -> DataFrame:
    """Explode all but the last item of `rest` into `item_column`, keeping the subsequent items as the new `rest`."""
    exploded = itemsets.select(
        "*", posexplode("rest").alias("position", item_column)
    ).filter("position + 1 < size(rest)")
    return exploded.withColumn(
        "rest", expr("slice(rest, position + 2, size(rest))")
    ).drop("position")


def _prune_infrequent_pairs(
    itemsets: DataFrame,
    item_column: str,
    pair_lookup: DataFrame,
    item_skew: KeySkewProfile,
) -> DataFrame:
    """Filter `rest` to the items that form a frequent pair with the item in `item_column`."""
    joined = skew_join(
        itemsets.withColumn("item", col(item_column)),
        pair_lookup,
        item_skew,
        spread_by=["rest"],
        how="inner",
    )
    return joined.withColumn("rest", array_intersect("rest", "partners")).select(
        *itemsets.columns
    )


def _build_rules(
    frequent_items: DataFrame, pairs: DataFrame, triples: DataFrame, total_baskets: int
) -> DataFrame:
    singleton_itemsets = frequent_items.selectExpr("array(item) AS items", "baskets")
    pair_itemsets = pairs.selectExpr("array(a, b) AS items", "baskets")
    triple_itemsets = triples.selectExpr("array(a, b, c) AS items", "baskets")
    return (
        pair_itemsets.union(triple_itemsets)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", expr("array_remove(items, consequent)"))
        .join(
            singleton_itemsets.union(pair_itemsets).toDF(
                "antecedent", "with_antecedent"
            ),
            "antecedent",
        )
        .join(frequent_items.toDF("consequent", "with_consequent"), "consequent")
        .withColumn("confidence", col("baskets") / col("with_antecedent"))
        .withColumn(
            "lift", col("confidence") / (col("with_consequent") / total_baskets)
        )
        .selectExpr(
            "antecedent", "consequent", "baskets AS basket_count", "confidence", "lift"
        )
    )
