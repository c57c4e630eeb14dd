"""Market-basket analysis: baskets, frequent itemsets and association rules.

* Baskets are the distinct non-empty product ids of an invoice's lines,
  gathered per invoice (a group bounded by the invoice's own list).
* Frequent itemsets come from Spark MLlib's parallel FP-growth.  It builds
  conditional FP-trees per item group with map-side merging, so a product in
  a third of all baskets is compressed into tree paths before the shuffle.
  The support test is exact: FP-growth mines a hair below the threshold and
  the result is filtered on integer counts.
* Rules enumerate every split of an itemset into antecedent and consequent
  (multi-item consequents included) with bit masks, then join both sides back
  to the itemsets for their counts.  Everything after mining works on the
  itemset table, which is small compared with the baskets.
* Grouped mining (per mall, per segment) runs one FP-growth over baskets of
  several groups at once: each item is tagged with its group's number, so
  itemsets never mix groups, and each group keeps its own threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.columns import items_text
from tillwise.operators.itemset_cubes import cube_sizes, itemset_cubes, listed_itemsets
from tillwise.session import written

RULE_METRICS = ["support", "confidence", "lift", "leverage", "conviction"]
RULE_COLUMNS = ["antecedents", "consequents"] + RULE_METRICS


def basket_quantities(lines: DataFrame) -> DataFrame:
    """Quantity per (invoice, product) for non-null products; absent means 0."""
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("invoice_no", "product_id")
            .agg(F.sum("quantity").cast("long").alias("quantity")))


def basket_sets(lines: DataFrame, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per basket: its distinct products sorted by code point.

    With ``group_cols`` baskets are formed per (group, invoice) over lines
    whose group keys are all non-null.
    """
    group_cols = list(group_cols)
    usable = lines.where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    for g in group_cols:
        usable = usable.where(F.col(g).isNotNull())
    baskets = usable.groupBy(*group_cols, "invoice_no").agg(
        F.sort_array(F.collect_set("product_id")).alias("items"))
    return baskets.select(*group_cols, "invoice_no", "items", F.size("items").alias("size"))


def basket_shape(baskets: DataFrame) -> DataFrame:
    """Number of baskets and of distinct products in them."""
    n = baskets.agg(F.count(F.lit(1))).scalar()
    return (baskets.select(F.explode("items").alias("item")).agg(F.count_distinct("item").alias("products"))
            .select(n.alias("baskets"), "products"))


def min_count(min_support: float, n: int) -> int:
    """Smallest basket count c with c / n >= min_support, computed exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def _fpgrowth(transactions: DataFrame, min_freq: int, n: int, items_col: str = "items") -> DataFrame:
    """Itemsets with count >= min_freq; FP-growth mines slightly below so that
    its floating-point threshold can never drop an itemset on the boundary."""
    support = (min_freq - 0.5) / n
    model = FPGrowth(itemsCol=items_col, minSupport=support, minConfidence=1.0).fit(transactions)
    return model.freqItemsets.where(F.col("freq") >= min_freq)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every itemset whose share of baskets is at least ``min_support``.

    Returns ``items`` (sorted), ``freq``, ``support``, ``length`` and ``n``,
    the number of baskets (kept for the rule metrics).
    """
    baskets = baskets.select("items").persist()
    n = baskets.count()
    if n == 0:
        baskets.unpersist()
        return _empty_itemsets(baskets.sparkSession, [])
    found = _fpgrowth(baskets, min_count(min_support, n), n)
    # The itemsets are few next to the baskets and are read several times
    # (each rule side is looked up in them), so they are written out.
    itemsets = written(found.select(
        F.array_sort("items").alias("items"),
        F.col("freq").cast("long").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support"),
        F.size("items").alias("length"),
        F.lit(n).cast("long").alias("n"),
    ))
    baskets.unpersist()
    return itemsets


def _empty_itemsets(spark, group_fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType(group_fields + [
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("freq", T.LongType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ])
    return spark.createDataFrame([], schema)


_TAG = "␟"  # separator between a group number and a product id

#: Groups of up to so many baskets are mined in closed form, which tells how many itemsets there are before it lists them.
SMALL_GROUP = 100_000
#: More frequent itemsets than this are not listed for one small group.
MOST_ITEMSETS = 1 << 24


def grouped_frequent_itemsets(baskets: DataFrame, group_cols: list[str], min_support: float = 0.01) -> DataFrame:
    """Frequent itemsets mined separately within each group's baskets.

    Each group g keeps its own threshold ceil(min_support * N_g).  In a small
    group that may be one or two baskets, and two bulk orders with 40 products
    in common then have 2 ** 40 frequent itemsets.  Small groups are therefore
    mined as cubes of itemsets (see ``itemset_cubes``); a group with more than
    ``MOST_ITEMSETS`` is named in an error before anything is listed.

    Larger groups are banded by the power of two of their threshold, and each
    band is mined by one FP-growth over its groups' baskets with every item
    tagged by the group's number, so no itemset crosses groups and no group is
    mined far below its own threshold.  The group table (one row per group) is
    the only thing brought to the driver.
    """
    if not group_cols:
        raise ValueError("grouped_frequent_itemsets needs at least one group column")
    spark = baskets.sparkSession
    group_fields = [baskets.schema[g] for g in group_cols]
    baskets = baskets.select(*group_cols, "items").persist()
    sizes = baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        baskets.unpersist()
        return _empty_itemsets(spark, group_fields)
    groups = [(gid, *[row[g] for g in group_cols], row["n"], min_count(min_support, row["n"])) for gid, row in enumerate(sizes)]
    group_schema = T.StructType(
        [T.StructField("gid", T.IntegerType())] + group_fields
        + [T.StructField("n", T.LongType()), T.StructField("min_freq", T.LongType())])
    group_table = spark.createDataFrame(groups, group_schema)
    # The group table has one row per group, so it is broadcast.
    numbered = baskets.join(F.broadcast(group_table), group_cols).select("gid", "min_freq", "n", "items")
    results = []
    if any(g[-2] <= SMALL_GROUP for g in groups):
        cubes = written(itemset_cubes(numbered.where(F.col("n") <= SMALL_GROUP), MOST_ITEMSETS))
        for gid, itemsets in cube_sizes(cubes).where(F.col("itemsets") > MOST_ITEMSETS).limit(1).collect():
            baskets.unpersist()
            named = ", ".join(f"{g} {groups[gid][i]!r}" for i, g in enumerate(group_cols, 1))
            raise ValueError(f"{named}: {groups[gid][-2]} baskets have at least {itemsets:.3g} itemsets that occur {groups[gid][-1]} "
                             "times or more; raise min_support, leave the group out or use their cubes")
        results.append(listed_itemsets(cubes))
    bands: dict[int, list[tuple]] = {}
    for g in groups:
        if g[-2] > SMALL_GROUP:
            bands.setdefault(int(math.log2(g[-1])), []).append(g)
    for members in bands.values():
        part = numbered.where(F.col("gid").isin([g[0] for g in members])).select(
            F.transform("items", lambda x: F.concat(F.col("gid").cast("string"), F.lit(_TAG), x)).alias("items"))
        found = _fpgrowth(part, min(g[-1] for g in members), sum(g[-2] for g in members))
        results.append(found.select(
            F.substring_index(F.col("items")[0], _TAG, 1).cast("int").alias("gid"),
            F.array_sort(F.transform("items", lambda x: F.substring(x, F.locate(_TAG, x) + 1, 1 << 30))).alias("items"),
            F.col("freq").cast("long").alias("freq")))
    found = results[0]
    for r in results[1:]:
        found = found.unionByName(r)
    joined = found.join(F.broadcast(group_table), "gid").where(F.col("freq") >= F.col("min_freq"))
    itemsets = written(joined.select(
        *group_cols, "items", "freq", (F.col("freq") / F.col("n")).alias("support"),
        F.size("items").alias("length"), F.col("n").cast("long").alias("n")))
    baskets.unpersist()
    return itemsets


def sampled_frequent_itemsets(baskets: DataFrame, min_support: float = 0.01, sample_size: int = 500_000,
                              seed: int = 42) -> DataFrame:
    """Frequent itemsets estimated from a uniform random sample of baskets.

    With m sampled baskets the standard error of a support is at most
    0.5 / sqrt(m); the default 500,000 keeps every estimate within 0.0025 of
    the true support with a wide margin.  When the sample would hold every
    basket the exact itemsets are returned.
    """
    baskets = baskets.select("items")
    n = baskets.count()
    if n <= sample_size:
        sample = baskets
    else:
        sample = baskets.sample(withReplacement=False, fraction=sample_size / n, seed=seed)
    return frequent_itemsets(sample, min_support).select("items", "support", "length")


def _mask_bit(mask: Column, i: Column) -> Column:
    return F.call_function("shiftright", mask, i).bitwiseAND(F.lit(1))


def rule_candidates(itemsets: DataFrame, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Every rule A -> C from a frequent itemset S split into non-empty A and C,
    with support, confidence, lift, leverage and conviction.

    An itemset of length L gives 2^L - 2 candidates (bit masks 1 .. 2^L - 2).
    Every subset of a frequent itemset is frequent, so both side lookups are
    inner equi-joins on the sorted item arrays.  Conviction is +Infinity when
    the rule always holds (count(S) = count(A)).
    """
    group_cols = list(group_cols)
    sets = itemsets.where(F.col("length") >= 2)
    split = sets.select(
        *group_cols, F.col("items"), F.col("freq").alias("freq_s"), F.col("n"),
        F.explode(F.sequence(F.lit(1).cast("long"),
                             F.call_function("shiftleft", F.lit(1).cast("long"), F.col("length")) - 2)).alias("mask"))
    split = split.select(
        *group_cols, "freq_s", "n",
        F.filter("items", lambda x, i: _mask_bit(F.col("mask"), i) == 1).alias("antecedents"),
        F.filter("items", lambda x, i: _mask_bit(F.col("mask"), i) == 0).alias("consequents"))
    lookup = itemsets.select(*group_cols, F.col("items").alias("antecedents"), F.col("freq").alias("freq_a"))
    return _with_metrics(split.join(lookup, group_cols + ["antecedents"]), itemsets, group_cols)


def _with_metrics(split: DataFrame, itemsets: DataFrame, group_cols: list[str]) -> DataFrame:
    """The five metrics of itemsets split in two, with the counts of the whole (freq_s) and of the antecedents (freq_a)."""
    cons = itemsets.select(*group_cols, F.col("items").alias("consequents"), F.col("freq").alias("freq_c"))
    rules = split.join(cons, group_cols + ["consequents"])
    n = F.col("n").cast("double")
    s_s, s_a, s_c = F.col("freq_s") / n, F.col("freq_a") / n, F.col("freq_c") / n
    confidence = F.col("freq_s") / F.col("freq_a")
    return rules.select(
        *group_cols, "antecedents", "consequents",
        s_s.alias("support"),
        confidence.alias("confidence"),
        (confidence / s_c).alias("lift"),
        (s_s - s_a * s_c).alias("leverage"),
        F.when(F.col("freq_s") == F.col("freq_a"), F.lit(float("inf")))
         .otherwise((F.lit(1.0) - s_c) / (F.lit(1.0) - confidence)).alias("conviction"),
    )


def confident_splits(itemsets: DataFrame, targets: DataFrame, min_confidence: float,
                     group_cols: list[str] | tuple[str, ...] = ()) -> list[DataFrame]:
    """Splits of the target itemsets whose rules are confident enough, by the number of their consequents.

    Moving one more item from the antecedents to the consequents can only make
    the antecedents more frequent, and so the rule less confident.  Consequents
    therefore grow item by item, in order, and only from splits that are still
    confident enough; the others are never formed.  Each step is a written
    table, and the steps end with the first one that keeps nothing.
    """
    group_cols = list(group_cols)
    lookup = itemsets.select(*group_cols, F.col("items").alias("antecedents"), F.col("freq").alias("freq_a"))
    last = targets.where(F.col("length") >= 2).select(
        *group_cols, F.col("freq").alias("freq_s"), "n", F.col("items").alias("antecedents"),
        F.array().cast("array<string>").alias("consequents"))
    steps = []
    while True:
        grown = last.where(F.size("antecedents") >= 2).select(
            *group_cols, "freq_s", "n", "consequents", F.col("antecedents").alias("all"),
            F.explode(F.expr("filter(antecedents, x -> size(consequents) = 0 or x > try_element_at(consequents, -1))")).alias("moved"))
        split = grown.select(*group_cols, "freq_s", "n", F.array_remove("all", F.col("moved")).alias("antecedents"),
                             F.concat("consequents", F.array("moved")).alias("consequents"))
        last = written(split.join(lookup, group_cols + ["antecedents"]).where(F.col("freq_s") / F.col("freq_a") >= F.lit(min_confidence)))
        steps.append(last)
        last = last.drop("freq_a")
        if last.isEmpty():
            return steps


def confident_rules(itemsets: DataFrame, min_confidence: float = 0.3,
                    group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The rule candidates with at least ``min_confidence``, without listing the others."""
    steps = confident_splits(itemsets, itemsets, min_confidence, group_cols)
    split = steps[0]
    for step in steps[1:]:
        split = split.unionByName(step)
    return _with_metrics(split, itemsets, list(group_cols))


def association_rules(itemsets: DataFrame, min_lift: float = 1.0,
                      group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Rule candidates with lift at least ``min_lift`` (inclusive)."""
    return rule_candidates(itemsets, group_cols).where(F.col("lift") >= F.lit(min_lift))


def strong_rules(rules: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3,
                 min_lift: float = 1.2) -> DataFrame:
    """Rules meeting all three inclusive thresholds."""
    return rules.where((F.col("support") >= F.lit(min_support))
                       & (F.col("confidence") >= F.lit(min_confidence))
                       & (F.col("lift") >= F.lit(min_lift)))


def rank_order() -> list[Column]:
    """Confidence descending, lift descending, then the two sides as text."""
    return [F.desc("confidence"), F.desc("lift"), F.asc(items_text("antecedents")), F.asc(items_text("consequents"))]


def top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """The first n rules in rank order, numbered from 1.

    ``orderBy().limit()`` is a distributed top-n; the numbering window then
    sees at most n rows.
    """
    first = rules.orderBy(*rank_order()).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*rank_order())).alias("rank"), *RULE_COLUMNS)


def rule_label(antecedents: Column, consequents: Column) -> Column:
    return F.concat(items_text(antecedents), F.lit(" → "), items_text(consequents))


def rule_labels(strong: DataFrame, n: int = 15) -> DataFrame:
    """Top rules with a readable 'A, B → C' label: the bubble chart's data."""
    return top_rules(strong, n).select(
        "rank", rule_label(F.col("antecedents"), F.col("consequents")).alias("label"),
        "support", "confidence", "lift")


def rule_metric_matrix(strong: DataFrame, n: int = 10) -> DataFrame:
    """Support, confidence and lift of the top n rules: the heatmap's data."""
    return rule_labels(strong, n)


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("freq"), F.asc("length"), F.asc(items_text("items"))]
    first = itemsets.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                        "items", "freq", "support", "length")


def mining_counts(itemsets: DataFrame, rules: DataFrame, strong: DataFrame) -> DataFrame:
    """Numbers of frequent itemsets, rules and strong rules in one row."""
    return itemsets.agg(F.count(F.lit(1)).alias("itemsets")).select(
        "itemsets",
        rules.agg(F.count(F.lit(1))).scalar().alias("rules"),
        strong.agg(F.count(F.lit(1))).scalar().alias("strong_rules"))


def rule_summary(strong: DataFrame) -> DataFrame:
    return strong.agg(
        F.count(F.lit(1)).alias("rules"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("lift").alias("mean_lift"),
        F.max("lift").alias("max_lift"))


def top_bundle(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest, then most frequent, itemset and its best rule."""
    order = [F.desc("length"), F.desc("freq"), F.asc(items_text("items"))]
    bundle = itemsets.orderBy(*order).limit(1).select("items", "length", "freq", "support")
    own = rules.select(
        F.array_sort(F.concat("antecedents", "consequents")).alias("items"),
        rule_label(F.col("antecedents"), F.col("consequents")).alias("best_rule"),
        "antecedents", "consequents", "confidence", "lift")
    own = own.join(bundle.select("items"), "items", "left_semi")
    best = own.orderBy(*rank_order()).limit(1).select("items", "best_rule", "confidence", "lift")
    return bundle.join(best, "items", "left").select(
        "items", "length", "freq", "support", "best_rule", "confidence", "lift")


def export_rows(strong: DataFrame) -> DataFrame:
    """Strong rules in rank order with both sides as ', '-joined text."""
    ranked = strong.select(
        F.row_number().over(Window.orderBy(*rank_order())).alias("rank"),
        items_text("antecedents").alias("antecedents"),
        items_text("consequents").alias("consequents"),
        *RULE_METRICS)
    return ranked


def rule_support_by_period(baskets: DataFrame, rules: DataFrame, period_col: str) -> DataFrame:
    """Support, confidence and lift of given rules within each period.

    ``baskets`` has (period, invoice_no, items).  The distinct rule sides
    (A, C and A ∪ C), each keyed by its own sorted item array, are broken
    into (side, item) rows; basket items join them on the item, and a basket
    holds a side when it matches all of the side's items.  No basket is
    paired with every rule, and no step gathers the sides into one task.
    """
    sides = (rules.select(F.col("antecedents").alias("s"))
             .union(rules.select(F.col("consequents").alias("s")))
             .union(rules.select(F.array_sort(F.concat("antecedents", "consequents")).alias("s")))
             .distinct())
    sides = sides.select("s", F.col("s").alias("side_id")).persist()
    side_items = sides.select("side_id", F.size("s").alias("side_len"), F.explode("s").alias("item"))
    basket_items = baskets.select(period_col, "invoice_no", F.explode("items").alias("item"))
    holding = (basket_items.join(side_items, "item")
               .groupBy(period_col, "invoice_no", "side_id", "side_len").agg(F.count(F.lit(1)).alias("hit"))
               .where(F.col("hit") == F.col("side_len"))
               .groupBy(period_col, "side_id").agg(F.count(F.lit(1)).alias("holding")))
    periods = baskets.groupBy(period_col).agg(F.count(F.lit(1)).alias("baskets"))
    period_list = periods.agg(F.collect_list(F.struct(period_col, "baskets"))).scalar()
    keyed = rules.select(
        "antecedents", "consequents", F.array_sort(F.concat("antecedents", "consequents")).alias("both"))
    keyed = (keyed.join(sides.select(F.col("s").alias("antecedents"), F.col("side_id").alias("a_id")), "antecedents")
             .join(sides.select(F.col("s").alias("consequents"), F.col("side_id").alias("c_id")), "consequents")
             .join(sides.select(F.col("s").alias("both"), F.col("side_id").alias("s_id")), "both"))
    grid = keyed.select("antecedents", "consequents", "a_id", "c_id", "s_id",
                        F.inline(period_list))
    def held(alias_id: str, name: str) -> DataFrame:
        return holding.select(period_col, F.col("side_id").alias(alias_id), F.col("holding").alias(name))
    joined = (grid.join(held("s_id", "n_s"), [period_col, "s_id"], "left")
              .join(held("a_id", "n_a"), [period_col, "a_id"], "left")
              .join(held("c_id", "n_c"), [period_col, "c_id"], "left"))
    n_s = F.coalesce("n_s", F.lit(0)).cast("double")
    n_a = F.coalesce("n_a", F.lit(0)).cast("double")
    n_c = F.coalesce("n_c", F.lit(0)).cast("double")
    total = F.col("baskets").cast("double")
    confidence = F.when(n_a > 0, n_s / n_a)
    share_c = n_c / total
    return joined.select(
        period_col, "antecedents", "consequents", F.col("baskets").cast("long").alias("baskets"),
        (n_s / total).alias("support"), confidence.alias("confidence"),
        F.when(share_c > 0, confidence / share_c).alias("lift"))


def category_pair_affinity(lines: DataFrame) -> DataFrame:
    """How often two product categories are bought in the same basket.

    For every pair of categories (a < b) found together in at least one
    basket: the baskets holding both, their share of all baskets with a
    known category (support), the confidence in each direction and the lift
    n_ab * N / (n_a * n_b).  A coarser companion to the product rules.

    Baskets are reduced to their sorted set of categories and counted per
    distinct set first (at most 2^C sets for C categories), so the pairs are
    formed on those few weighted sets, never per basket.
    """
    per_basket = (lines.where(F.col("category").isNotNull())
                  .groupBy("invoice_no").agg(F.array_sort(F.collect_set("category")).alias("cats")))
    sets = per_basket.groupBy("cats").agg(F.count(F.lit(1)).alias("w")).persist()
    total = sets.agg(F.sum("w")).scalar()
    singles = (sets.select(F.explode("cats").alias("category"), "w")
               .groupBy("category").agg(F.sum("w").alias("n")))
    pairs = sets.select(
        F.explode(F.flatten(F.transform(
            F.col("cats"),
            lambda a, i: F.transform(F.slice("cats", i + 2, F.size("cats")),
                                     lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))).alias("p"),
        "w")
    both = pairs.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")).agg(
        F.sum("w").alias("baskets"))
    n_a = singles.select(F.col("category").alias("category_a"), F.col("n").alias("n_a"))
    n_b = singles.select(F.col("category").alias("category_b"), F.col("n").alias("n_b"))
    joined = both.join(n_a, "category_a").join(n_b, "category_b")
    n_ab = F.col("baskets").cast("double")
    return joined.select(
        "category_a", "category_b", F.col("baskets").cast("long").alias("baskets"),
        (n_ab / total).alias("support"),
        (n_ab / F.col("n_a")).alias("confidence_a_b"),
        (n_ab / F.col("n_b")).alias("confidence_b_a"),
        (n_ab * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))
