"""Descriptive reports over the enriched line items.

Each report is one grouped aggregate: Spark aggregates partially on the map
side, shuffles only the partial results on the grouping key, and finishes
there.  Null grouping keys are left out, and a sum over only null amounts
counts as 0.  Rankings and shares are computed on the aggregated rows, which
are few, never on the fact itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import AGE_BANDS, band_order, day_order, revenue_sum


def _ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Add ``rank`` from 1 by measure descending, then key ascending.

    Runs on an aggregate with one row per key (malls, categories), so the
    single-partition window sees a handful of rows.
    """
    order = Window.orderBy(F.desc(measure), F.asc(key))
    return df.withColumn("rank", F.row_number().over(order))


def _share(revenue: Column, partition: list[str]) -> Column:
    total = F.sum(revenue).over(Window.partitionBy(*partition))
    return F.try_divide(revenue.cast("double"), total.cast("double"))


def revenue_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Revenue per combination of non-null keys."""
    known = lines
    for k in keys:
        known = known.where(F.col(k).isNotNull())
    return known.groupBy(*keys).agg(revenue_sum().alias("revenue"))


def revenue_by_mall(lines: DataFrame) -> DataFrame:
    return _ranked(revenue_by(lines, "shopping_mall"), "revenue", "shopping_mall").select(
        "rank", "shopping_mall", "revenue")


def transactions_by_mall(lines: DataFrame) -> DataFrame:
    per_mall = (lines.where(F.col("shopping_mall").isNotNull())
                .groupBy("shopping_mall").agg(F.count_distinct("invoice_no").alias("transactions")))
    return _ranked(per_mall, "transactions", "shopping_mall").select("rank", "shopping_mall", "transactions")


def revenue_by_category(lines: DataFrame) -> DataFrame:
    return _ranked(revenue_by(lines, "category"), "revenue", "category").select("rank", "category", "revenue")


def category_revenue_share(lines: DataFrame) -> DataFrame:
    per = revenue_by(lines, "category")
    return per.select("category", "revenue", _share(F.col("revenue"), []).alias("share"))


def mall_revenue_share(lines: DataFrame) -> DataFrame:
    """Mall share of revenue and the running share down the ranking."""
    ranked = revenue_by_mall(lines).withColumn("share", _share(F.col("revenue"), []))
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select("rank", "shopping_mall", "revenue", "share",
                         F.sum("share").over(running).alias("cumulative_share"))


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Revenue and units per catalogued product sold at least once."""
    return (lines.where(F.col("category").isNotNull())
            .groupBy("product_id", "category")
            .agg(F.sum("quantity").cast("long").alias("units"), revenue_sum().alias("revenue"))
            .select("product_id", "category", "units", "revenue"))


def top_products_per_category(lines: DataFrame, n: int = 10) -> DataFrame:
    """At most n products per category by revenue, ties by product id.

    The window is partitioned by category, and Spark pushes the rank limit
    below the shuffle (a per-partition top-n before the exchange).
    """
    per = revenue_by(lines, "category", "product_id")
    order = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("category", "rank", "product_id", "revenue"))


def top_products_matrix(lines: DataFrame, n: int = 10) -> DataFrame:
    """The top-product list with each category's total over its listed products
    and the category's rank by that total (the matrix in long form)."""
    top = top_products_per_category(lines, n)
    totals = top.groupBy("category").agg(F.sum("revenue").cast("decimal(38,2)").alias("category_total"))
    totals = totals.withColumn("category_rank", F.row_number().over(
        Window.orderBy(F.desc("category_total"), F.asc("category"))))
    return (top.join(totals, "category")
            .select("category_rank", "category", "category_total", "rank", "product_id", "revenue"))


def revenue_by_payment(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "payment_method").select("payment_method", "revenue")


def revenue_by_month(lines: DataFrame) -> DataFrame:
    return revenue_by(lines, "month").select("month", "revenue")


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Revenue per day name, with 1 for Monday up to 7 for Sunday."""
    dated = lines.where(F.col("invoice_date").isNotNull())
    return (dated.groupBy("weekday")
            .agg(F.min(day_order("invoice_date")).cast("int").alias("day_order"), revenue_sum().alias("revenue"))
            .select("day_order", "weekday", "revenue"))


def mall_month_revenue(lines: DataFrame) -> DataFrame:
    known = lines.where(F.col("shopping_mall").isNotNull() & F.col("month").isNotNull())
    return known.groupBy("shopping_mall", "month").agg(
        revenue_sum().alias("revenue"), F.count_distinct("invoice_no").alias("invoices"))


def mall_category_revenue(lines: DataFrame) -> DataFrame:
    per = revenue_by(lines, "shopping_mall", "category")
    return per.select("shopping_mall", "category", "revenue",
                      _share(F.col("revenue"), ["shopping_mall"]).alias("share"))


def _headline(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue, orders, customers and mean basket size and value.

    A basket mean over distinct invoices equals the total over lines divided
    by the number of distinct invoices, because every line belongs to exactly
    one invoice number; so one aggregate pass suffices.
    """
    orders = F.count_distinct("invoice_no")
    amount = F.coalesce(F.sum("line_amount"), F.lit(0))
    return lines.groupBy(*keys).agg(
        amount.cast("decimal(38,2)").alias("total_revenue"),
        orders.alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.try_divide(F.sum("quantity").cast("double"), orders.cast("double")).alias("avg_basket_size"),
        F.try_divide(amount.cast("double"), orders.cast("double")).alias("avg_basket_value"),
    )


def kpi_overview(lines: DataFrame) -> DataFrame:
    return _headline(lines, [])


def monthly_kpis(lines: DataFrame) -> DataFrame:
    return _headline(lines.where(F.col("month").isNotNull()), ["month"])


def dataset_overview(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("shopping_mall").alias("malls"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def snapshot_date(lines: DataFrame) -> DataFrame:
    """Latest invoice date plus one day: the reference date for recency."""
    return lines.agg(F.date_add(F.max("invoice_date"), 1).alias("snapshot_date"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(column).distinct()


def customers_by_mall_month(lines: DataFrame) -> DataFrame:
    known = lines.where(F.col("shopping_mall").isNotNull() & F.col("month").isNotNull())
    return known.groupBy("shopping_mall", "month").agg(F.count_distinct("customer_id").alias("customers"))


def customer_sketches(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Mergeable HyperLogLog sketches of the customers per mall and month.

    Sketches of disjoint sets of lines merge (``hll_union_agg``) into a sketch
    of their union, so daily partial results roll up without rescanning.
    With lg_config_k = 16 the relative standard error is about 0.4%.
    """
    known = lines.where(F.col("shopping_mall").isNotNull() & F.col("month").isNotNull())
    return known.groupBy("shopping_mall", "month").agg(
        # Sketches ignore empty text, so every id gets a first letter.
        F.hll_sketch_agg(F.concat(F.lit("c"), "customer_id"), lg_config_k).alias("sketch"))


def approx_customers_by_mall_month(lines: DataFrame, lg_config_k: int = 16) -> DataFrame:
    return customer_sketches(lines, lg_config_k).select(
        "shopping_mall", "month", F.hll_sketch_estimate("sketch").cast("double").alias("customers_estimate"))


def basket_value_quantiles(lines: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of invoice value per mall.

    ``percentile_approx`` keeps a bounded summary per mall and returns a value
    of the data whose rank is within n / accuracy of the exact rank.
    """
    invoices = (lines.where(F.col("shopping_mall").isNotNull())
                .groupBy("shopping_mall", "invoice_no")
                .agg(F.coalesce(F.sum("line_amount"), F.lit(0)).cast("double").alias("value")))
    qs = [float(q) for q in quantiles]
    per_mall = invoices.groupBy("shopping_mall").agg(
        F.percentile_approx("value", qs, accuracy).alias("values"))
    return per_mall.select(
        "shopping_mall",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("value"))).alias("z"),
    ).select("shopping_mall", F.col("z.quantile").alias("quantile"), F.col("z.value").alias("value"))


def crosstab_counts(lines: DataFrame, row: str, column: str) -> DataFrame:
    """Line counts for every pair of observed row and column values, 0 if none.

    The lines are aggregated once.  The values of each side are few (genders,
    categories, bands, malls), so the counts fit one row, from which every
    count is spread over all column values: itself on its own, 0 on the rest.
    """
    known = lines.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    counts = known.groupBy(row, column).agg(F.count(F.lit(1)).alias("n"))
    table = counts.agg(F.collect_set(column).alias("values"),
                       F.collect_list(F.struct(F.col(row), F.col(column).alias("own"), "n")).alias("cells"))
    spread = (table.select("values", F.inline("cells"))
              .select(row, "own", "n", F.explode("values").alias(column)))
    return spread.groupBy(row, column).agg(
        F.sum(F.when(F.col("own") == F.col(column), F.col("n")).otherwise(F.lit(0))).cast("long").alias("line_count"))


def gender_category_crosstab(lines: DataFrame) -> DataFrame:
    return crosstab_counts(lines, "gender", "category")


def age_group_mall_crosstab(lines: DataFrame) -> DataFrame:
    return crosstab_counts(lines, "age_group", "shopping_mall").select(
        band_order("age_group").cast("int").alias("band_order"), "age_group", "shopping_mall", "line_count")


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin index 0..bins-1 of x on equal-width bins spanning [lo, hi].

    Bins are left-closed, the last also holding hi; the index is corrected
    against the exact edges lo + b * (hi - lo) / bins so that values on an
    edge land where the edges say.
    """
    width = (hi - lo) / F.lit(bins)
    raw = F.least(F.floor((x - lo) / width), F.lit(bins - 1)).cast("int")
    low_edge = lo + raw * width
    high_edge = lo + (raw + 1) * width
    return (F.when(x < low_edge, raw - 1)
            .when((x >= high_edge) & (raw < bins - 1), raw + 1)
            .otherwise(raw))


def _widened(lo: Column, hi: Column) -> tuple[Column, Column]:
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def age_histogram_by_mall(lines: DataFrame, bins: int = 15) -> DataFrame:
    """Line counts per mall in equal-width age bins shared by every mall.

    The lines are aggregated once, to counts per mall and age in years.  These
    are few, so the range of ages and the bins are taken from them.
    """
    known = lines.where(F.col("shopping_mall").isNotNull() & F.col("age").isNotNull())
    counts = known.groupBy("shopping_mall", "age").agg(F.count(F.lit(1)).alias("n"))
    table = counts.agg(F.min("age").cast("double").alias("least"), F.max("age").cast("double").alias("most"),
                       F.collect_list(F.struct("shopping_mall", "age", "n")).alias("cells"))
    lo, hi = _widened(F.col("least"), F.col("most"))
    ages = table.select(lo.alias("lo"), hi.alias("hi"), F.inline("cells"))
    own = equal_width_bin(F.col("age").cast("double"), F.col("lo"), F.col("hi"), bins)
    spread = ages.select("shopping_mall", "lo", "hi", "n", own.alias("own"),
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (spread.groupBy("shopping_mall", "bin", "lo", "hi")
            .agg(F.sum(F.when(F.col("own") == F.col("bin"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("line_count"))
            .select("shopping_mall", "bin",
                    (F.col("lo") + F.col("bin") * width).alias("bin_low"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
                    "line_count"))


def mall_line_ages(lines: DataFrame, mall: str = "HBR") -> DataFrame:
    """The lines of one mall with a known age: the slice behind its histogram."""
    return (lines.where((F.col("shopping_mall") == F.lit(mall)) & F.col("age").isNotNull())
            .select("invoice_no", "line_no", "received_at", "age"))


def unknown_product_tokens(lines: DataFrame) -> DataFrame:
    """Non-empty product tokens that match no catalogue product."""
    unknown = lines.where(F.col("category").isNull() & F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"))


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first n rows in key order, numbered from 1 (a distributed top-n)."""
    first = df.orderBy(*order_by).limit(n)
    return first.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def band_labels() -> list[str]:
    return [label for _, _, label in AGE_BANDS]


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Baskets per mall and basket size (distinct products), with each size's
    share of the mall's baskets: how often single items, typical baskets and
    bulk orders occur.  ``baskets`` has one row per (shopping_mall, invoice)."""
    per = baskets.groupBy("shopping_mall", "size").agg(F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy("shopping_mall"))
    return per.select("shopping_mall", F.col("size").cast("int").alias("size"), "baskets",
                      (F.col("baskets") / total).alias("share"))


def category_month_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per category and month with the category's share of that
    month's revenue over known categories: the time pattern of the mix."""
    per = revenue_by(lines, "month", "category")
    return per.select("month", "category", "revenue", _share(F.col("revenue"), ["month"]).alias("share"))
