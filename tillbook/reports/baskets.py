"""Market basket analysis. A basket is the set of products that share an order ID.

Itemsets are counted level by level (Apriori), and only frequent itemsets are extended. Three
optimizations limit combinatorial explosion on large baskets while keeping the counts exact:

* Products below minimum support are pruned from the baskets first.
* Identical baskets are deduplicated and expanded once, weighted by their count.
* The largest baskets, fewer in number than the minimum support count, are never expanded. A
  frequent itemset must also occur in another basket and is found there; a per-product bitmask then
  adds the large baskets to its count.

MLlib's FP-growth is not used, because its tree overflows the stack on a single very large basket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
)

from tillbook.operators.skew import dimension_join
from tillbook.sources.scratch import materialize

_MASK_BITS = 63


def find_product_pairs(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return ordered product pairs in at least `min_baskets` baskets, with confidence and lift."""
    basket_items, total_baskets = _get_basket_items(items)
    levels = _iter_frequent_itemsets(basket_items, min_baskets)
    singletons, pairs = next(levels), next(levels)

    product_counts = singletons.select(get("itemset", 0), "baskets")
    confidence = col("baskets") / col("holding")
    return (
        pairs.select(
            "baskets", explode(array("itemset", reverse("itemset"))).alias("pair")
        )
        .withColumns({"product_id": get("pair", 0), "other_product_id": get("pair", 1)})
        .join(product_counts.toDF("product_id", "holding"), "product_id")
        .join(
            product_counts.toDF("other_product_id", "holding_other"), "other_product_id"
        )
        .select(
            "product_id",
            "other_product_id",
            "baskets",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("holding_other")).alias("lift"),
        )
    )


def find_frequent_itemsets(
    items: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 10
) -> DataFrame:
    """Return all itemsets that meet both the `min_support` fraction and the `min_baskets` count."""
    basket_items, total_baskets = _get_basket_items(items)
    levels = _iter_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(total_baskets * min_support))
    )
    singletons = next(levels)
    higher_levels = takewhile(lambda itemsets: not itemsets.isEmpty(), levels)
    return reduce(DataFrame.unionByName, higher_levels, singletons).select(
        array_join(col("itemset").cast("array<string>"), ",").alias("product_ids"),
        size("itemset").alias("set_size"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )


def _get_basket_items(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null (order_id, product_id) pairs and the number of baskets."""
    basket_items = materialize(
        items.select("order_id", "product_id").dropna().distinct()
    )
    return basket_items, basket_items.select("order_id").distinct().count()


def _iter_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int
) -> Iterator[DataFrame]:
    """Yield the sorted itemsets in at least `min_baskets` baskets: size one, then two, and so on."""
    counts = basket_items.groupBy("product_id").agg(count("*").alias("baskets"))
    products = materialize(counts.filter(col("baskets") >= min_baskets))
    small_baskets, masks = _split_largest_baskets(
        _build_baskets(basket_items, products), min(min_baskets - 1, _MASK_BITS)
    )
    products = materialize(
        products.join(masks, "product_id", "left").fillna(0, ["mask"])
    )

    frequent = products.select(array("product_id").alias("itemset"), "baskets", "mask")
    product_masks = products.select("product_id", col("mask").alias("product_mask"))
    next_itemset = array_append("itemset", col("product_id")).alias("itemset")
    suffix = F.slice("rest", col("index") + 2, size("rest")).alias("rest")

    # Each row holds an itemset prefix and, in `rest`, the basket's products that sort after it.
    prefixes = small_baskets.withColumn("itemset", array().cast("array<bigint>"))
    while True:
        yield frequent
        extended = (
            prefixes.select("*", posexplode("rest").alias("index", "product_id"))
            .filter(col("index") + 1 < size("rest"))
            .select(next_itemset, suffix, "copies")
        )
        prefixes = dimension_join(extended, frequent, ["itemset"], "left_semi")
        frequent = materialize(
            prefixes.select("itemset", explode("rest").alias("product_id"), "copies")
            .groupBy("itemset", "product_id")
            .agg(F.sum("copies").alias("copies"))
            .join(frequent, "itemset")
            .join(product_masks, "product_id")
            .withColumn("mask", col("mask").bitwiseAND(col("product_mask")))
            .select(
                next_itemset,
                (col("copies") + bit_count("mask")).alias("baskets"),
                "mask",
            )
            .filter(col("baskets") >= min_baskets)
        )


def _build_baskets(basket_items: DataFrame, frequent_products: DataFrame) -> DataFrame:
    """Return the distinct baskets of two or more frequent products, with their counts.

    Pruning infrequent products first bounds the size of the collected arrays.
    """
    return materialize(
        dimension_join(basket_items, frequent_products, ["product_id"], "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("rest"))
        .filter(size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("copies"), F.min("order_id").alias("order_id"))
    )


def _split_largest_baskets(baskets: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Split off the `n` largest baskets that occur only once.

    Return the remaining baskets and a per-product bitmask of membership in the removed ones.
    """
    largest = baskets.filter(col("copies") == 1).orderBy(
        size("rest").desc(), "order_id"
    )
    order_ids = [row.order_id for row in largest.select("order_id").limit(n).collect()]
    position = array_position(
        lit(order_ids).cast("array<bigint>"), col("order_id")
    ).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), position - 1)
    masks = (
        baskets.filter(position > 0)
        .select(explode("rest").alias("product_id"), bit.alias("bit"))
        .groupBy("product_id")
        .agg(bit_or("bit").alias("mask"))
    )
    return baskets.filter(position == 0).drop("order_id"), masks
