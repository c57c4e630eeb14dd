"""Customer features: recency, frequency, monetary, demographics, category
mix and preferences, one row per purchasing customer.

All per-customer work is a ``groupBy('customer_id')``.  Sums and maxima are
combined on the map side before the shuffle, and distinct invoice counts are
planned as a two-level aggregate keyed first by (customer, invoice), so the
walk-in account that holds a large share of all lines is pre-aggregated
rather than shipped to one task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import CATEGORIES, age_band

SHARE_COLUMNS = [f"share_{c.lower()}" for c in CATEGORIES]
FEATURE_COLUMNS = ["recency", "frequency", "monetary", "age"] + SHARE_COLUMNS
CUSTOMER_FEATURE_COLUMNS = (
    ["customer_id", "recency", "frequency", "monetary", "age", "gender"]
    + SHARE_COLUMNS + ["mall_preference", "payment_preference"]
)

STATE_COLUMNS = ["last_purchase" if c == "recency" else c for c in CUSTOMER_FEATURE_COLUMNS]


def _customers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("customer_id").isNotNull())


def customer_rfm(lines: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Recency (days to the snapshot, at least 1), frequency (distinct
    invoices) and monetary value (summed amount, nulls as 0) per customer.

    The snapshot is the latest invoice date over all lines plus one day; it
    is a scalar subquery, evaluated once and inlined into the projection.
    """
    if snapshot is None:
        snapshot = lines.agg(F.date_add(F.max("invoice_date"), 1)).scalar()
    per = _customers(lines).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
    )
    return per.select(
        "customer_id", "last_purchase",
        F.datediff(snapshot, F.col("last_purchase")).cast("int").alias("recency"),
        "frequency", "monetary",
    )


def customer_demographics(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Age, gender and age band of each purchasing customer.

    ``shoppers`` has one row per registered customer; it meets one row per
    purchasing customer here, not every line.
    """
    per = _customers(lines).select("customer_id").distinct().join(shoppers, "customer_id", "left")
    return per.select("customer_id", "age", "gender", age_band("age").alias("age_group"))


def most_frequent(lines: DataFrame, column: str, name: str) -> DataFrame:
    """Each customer's most frequent non-null value of ``column``, counted in
    lines; ties go to the smallest text; null (with 0 lines) when none.

    Lines are first counted per (customer, value), a map-side combined
    aggregate; the pick is then the minimum of (-count, value) per customer.
    """
    counts = (_customers(lines).groupBy("customer_id", column)
              .agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("customer_id").agg(
        F.min(F.when(F.col(column).isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col(column).alias("v")))).alias("best"))
    return best.select(
        "customer_id", F.col("best.v").alias(name),
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("long").alias("lines"))


def mall_preference(lines: DataFrame) -> DataFrame:
    return most_frequent(lines, "shopping_mall", "mall_preference")


def payment_preference(lines: DataFrame) -> DataFrame:
    return most_frequent(lines, "payment_method", "payment_preference")


def category_spend(lines: DataFrame) -> DataFrame:
    """Spend per customer and category bought; lines of unknown category are left out."""
    known = _customers(lines).where(F.col("category").isNotNull())
    return known.groupBy("customer_id", "category").agg(
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)").alias("spend"))


def customer_category_spend(spend: DataFrame) -> DataFrame:
    """``category_spend`` rows with a 0 for every observed category in which a customer bought nothing.

    ``spend`` is read twice, so it should be a written table.  Each customer's
    rows become one map, from which the few observed categories are read.
    """
    categories = spend.select("category").distinct().agg(F.collect_list("category")).scalar()
    bought = spend.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "spend"))).alias("bought"))
    grid = bought.select("customer_id", "bought", F.explode(categories).alias("category"))
    return grid.select("customer_id", "category",
                       F.coalesce(F.try_element_at("bought", F.col("category")), F.lit(0))
                       .cast("decimal(38,2)").alias("spend"))


def customer_category_share(spend: DataFrame) -> DataFrame:
    """Each category's share of the customer's spend over known categories, from ``category_spend`` rows."""
    spend = customer_category_spend(spend)
    total = F.sum("spend").over(Window.partitionBy("customer_id"))
    return spend.select("customer_id", "category",
                        F.try_divide(F.col("spend").cast("double"), total.cast("double")).alias("share"))


def customer_features(lines: DataFrame, snapshot: Column | None = None,
                      shoppers: DataFrame | None = None) -> DataFrame:
    """One feature row per purchasing customer.

    With ``shoppers`` (one row per registered customer) age and gender are
    attached to the finished per-customer rows.  Lines computed by a join with
    the register then no longer need that join, and the lines of one large
    account are combined where they are read instead of meeting in one task.
    Without it, age and gender are taken from the lines, as of a stored fact.

    Recency counts days from the customer's last purchase to the snapshot,
    the latest invoice date over all lines plus one day.  Without a given
    snapshot it is taken from the same per-customer aggregate (its
    null-customer group included); callers holding the raw feed can pass
    the cheaper ``lines.feed_snapshot``, which is equal.
    """
    per = _feature_aggregate(lines, shoppers)
    if snapshot is None:
        snapshot = per.agg(F.date_add(F.max("last_purchase"), 1)).scalar()
    return with_recency(per.where(F.col("customer_id").isNotNull()).select(*STATE_COLUMNS), snapshot)


def with_recency(state: DataFrame, snapshot) -> DataFrame:
    """Feature rows from ``customer_feature_state`` rows and a snapshot date."""
    return state.select(
        "customer_id", F.datediff(snapshot, F.col("last_purchase")).cast("int").alias("recency"),
        *[c for c in CUSTOMER_FEATURE_COLUMNS if c not in ("customer_id", "recency")])


def customer_feature_state(lines: DataFrame) -> DataFrame:
    """Customer features with the last purchase date in place of recency.

    Every value depends only on the customer's own lines, so the rows of
    some customers can be rebuilt from their lines alone; recency follows
    from the last purchase and the global snapshot when the table is read.
    """
    return _feature_aggregate(lines).where(F.col("customer_id").isNotNull()).select(*STATE_COLUMNS)


def _most_lines(places: str, field: str) -> Column:
    """The non-null value of a field with most lines among a customer's places; the smallest text on a tie."""
    values = F.array_distinct(F.transform(places, lambda p: p[field]))
    lines_of = lambda value: F.aggregate(places, F.lit(0).cast("long"), lambda n, p: n + F.when(p[field] == value, p["n"]).otherwise(0))
    ranked = F.transform(F.array_compact(values), lambda value: F.struct((-lines_of(value)).alias("order"), value.alias("value")))
    return F.array_min(ranked)["value"]


def _feature_aggregate(lines: DataFrame, shoppers: DataFrame | None = None) -> DataFrame:
    """All per-customer figures, from sums per customer, mall and payment method.

    These sums combine in hash tables where the lines are read, and few rows are left for each customer, however many
    lines it has; `mode` and distinct counts over the lines would sort and shuffle a wide row for every invoice instead.
    Invoices are counted from their numbers alone.  Age and gender on the lines come from the shopper dimension, so they
    are the same on every line of a customer and can be grouping keys.
    """
    amount = F.coalesce(F.col("line_amount"), F.lit(0))
    category = F.col("category")
    keys = ["customer_id"] if shoppers is not None else ["customer_id", "age", "gender"]
    # Every line counts in one of these sums.
    classes = {f"amount_{c.lower()}": category == c for c in CATEGORIES} | {
        "amount_other": category.isNotNull() & ~category.isin(*CATEGORIES), "amount_unknown": category.isNull()}
    places = lines.groupBy(*keys, "shopping_mall", "payment_method").agg(
        F.max("invoice_date").alias("last_purchase"), F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(holds, amount)).alias(name) for name, holds in classes.items()])
    per = places.groupBy(*keys).agg(
        F.max("last_purchase").alias("last_purchase"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)").alias(name) for name in classes],
        F.collect_list(F.struct("shopping_mall", "payment_method", "n")).alias("places"))
    known_total = sum((F.col(name) for name in list(classes)[1:-1]), F.col(list(classes)[0]))
    per = per.select(
        *keys, "last_purchase", (known_total + F.col("amount_unknown")).cast("decimal(38,2)").alias("monetary"),
        known_total.cast("double").alias("known_total"), *[F.col(name).cast("double").alias(name) for name in classes],
        _most_lines("places", "shopping_mall").alias("mall_preference"), _most_lines("places", "payment_method").alias("payment_preference"))
    invoices = (lines.where("customer_id is not null").select("customer_id", "invoice_no").distinct()
                .groupBy("customer_id").agg(F.count("invoice_no").alias("frequency")))
    per = per.join(invoices, "customer_id", "left")
    if shoppers is not None:
        per = per.join(shoppers, "customer_id", "left")
    shares = [
        F.when(F.col("known_total") != 0,
               F.col(f"amount_{c.lower()}") / F.col("known_total")).alias(f"share_{c.lower()}")
        for c in CATEGORIES
    ]
    return per.select("customer_id", "last_purchase", "frequency", "monetary", "age", "gender", *shares,
                      "mall_preference", "payment_preference")


def feature_matrix(features: DataFrame) -> DataFrame:
    """The numeric clustering input: nine features as double, nulls as 0."""
    return features.select(
        "customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])
