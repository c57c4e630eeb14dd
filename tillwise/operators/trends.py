"""How sales develop: cohort retention, revenue alerts and demand forecasts.

Lines are summed per customer and month, per mall and day, or per mall, product and day before any window, so a
window's partition holds one row per calendar day or month at most, however many lines a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import revenue_sum

#: Weeks after which a week's sales count half as much in a forecast.
HALF_LIFE = 8


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers and revenue of each month's new customers, by calendar months since their first purchase."""
    monthly = (lines.where("customer_id is not null and month is not null")
               .groupBy("customer_id", "month").agg(revenue_sum().alias("revenue"))
               .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id"))))
    number = {c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") for c in ("month", "cohort")}
    active = monthly.groupBy("cohort", (number["month"] - number["cohort"]).alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def revenue_alerts(lines: DataFrame, threshold: float = 3.0, history: int = 28) -> DataFrame:
    """Days on which a mall's revenue lies `threshold` deviations or more from the mean of its last `history` days of sales."""
    daily = (lines.where("shopping_mall is not null and invoice_date is not null")
             .groupBy("shopping_mall", "invoice_date").agg(revenue_sum().alias("revenue")))
    before = Window.partitionBy("shopping_mall").orderBy("invoice_date").rowsBetween(-history, -1)
    value = F.col("revenue").cast("double")
    scored = daily.select(
        "*", F.count(F.lit(1)).over(before).alias("days"), F.avg(value).over(before).alias("expected"),
        F.stddev_pop(value).over(before).alias("deviation"))
    return (scored.where((F.col("days") == history) & (F.col("deviation") > 0))
            .withColumn("score", (value - F.col("expected")) / F.col("deviation"))
            .where(F.abs("score") >= threshold).drop("days"))


def daily_units(lines: DataFrame) -> DataFrame:
    """Units of each catalogue product sold per mall and day."""
    return (lines.where("shopping_mall is not null and category is not null and invoice_date is not null")
            .groupBy("shopping_mall", "product_id", "invoice_date").agg(F.count(F.lit(1)).alias("units")))


def demand_forecast(daily: DataFrame) -> DataFrame:
    """Expected weekly units per mall and product: four weeks of backtest and the next four weeks.

    `daily` holds the rows of `daily_units` and is read three times, so it should be a written table.  Week 0 ends on
    its latest day.  A forecast is the mean of all earlier weeks, weeks without sales included, in which a week's weight
    halves every HALF_LIFE weeks.  The backtest (weeks -3 to 0) uses sales before week -3 only.
    """
    latest = daily.agg(F.max("invoice_date")).scalar()
    week = F.ceil(-F.datediff(latest, F.col("invoice_date")) / F.lit(7)).cast("int")
    oldest = daily.agg(F.min("invoice_date")).scalar()
    weeks = F.floor(F.datediff(latest, oldest) / F.lit(7)) + 1  # up to week 0
    keep = 0.5 ** (1 / HALF_LIFE)

    def mean_until(last: int):
        weight = F.when(F.col("week") <= last, F.pow(F.lit(keep), last - F.col("week")))
        return F.coalesce(F.sum(F.col("units") * weight), F.lit(0.0)) * (1 - keep)

    recent = [F.coalesce(F.sum(F.when(F.col("week") == w, F.col("units"))), F.lit(0)).alias(f"week_{-w}") for w in range(-3, 1)]
    pairs = (daily.withColumn("week", week).groupBy("shopping_mall", "product_id")
             .agg(F.min("week").alias("first"), mean_until(-4).alias("past"), mean_until(0).alias("now"), *recent)
             .where("first < -3"))
    total = {"past": 1 - F.pow(F.lit(keep), weeks - 4), "now": 1 - F.pow(F.lit(keep), weeks)}
    rows = [F.struct(F.lit(w).alias("week"), (F.col(f"week_{-w}") if w <= 0 else F.lit(None)).cast("long").alias("units"),
                     (F.col(name) / total[name]).alias("forecast"))
            for w in range(-3, 5) for name in ["past" if w <= 0 else "now"]]
    return pairs.select("shopping_mall", "product_id", F.explode(F.array(*rows)).alias("row")).select(
        "shopping_mall", "product_id", F.date_add(latest, F.col("row.week") * 7 - 6).alias("week_start"),
        "row.units", "row.forecast")
