"""What customers are likely to do next: churn probabilities, spending, product recommendations and purchase sequences."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import revenue_sum
from tillwise.operators.baskets import min_count
from tillwise.session import written

OUTLOOK_DAYS = 90
HISTORY_FEATURES = ["log_days", "log_recency", "log_tenure", "log_amount", "log_recent"]
#: A task holds the similarities of all products to some of them, up to so many numbers (64 MB).
SLAB = 1 << 23
#: Customers that one task scores.  Every task gets its slab's similarities, so more tasks mean more copies of these.
CUSTOMERS_PER_TASK = 250_000


def customer_days(lines: DataFrame) -> DataFrame:
    """Spend per customer and day of purchase."""
    return (lines.where("customer_id is not null and invoice_date is not null").groupBy("customer_id", "invoice_date")
            .agg(revenue_sum().alias("amount")))


def _histories(days: DataFrame, seed: int) -> tuple[DataFrame, Column]:
    """What each customer had bought as of the latest day and as of 90 days before it, and whether the 90 days after are known.

    A fifth of the customers is held out of what is learnt from the earlier date; the choice depends on their ids only.
    """
    last = F.lit(days.agg(F.max("invoice_date")).first()[0]).cast("date")
    cutoff = F.date_sub(last, OUTLOOK_DAYS)
    age = F.datediff("as_of", "invoice_date")
    spent = lambda when: F.coalesce(F.sum(F.when(when, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    past = days.select("*", F.explode(F.array(cutoff, last)).alias("as_of")).groupBy("customer_id", "as_of").agg(
        F.max("invoice_date").alias("latest"),
        F.log1p(F.count_if(age >= 0)).alias("log_days"), F.log1p(F.min(F.when(age >= 0, age))).alias("log_recency"),
        F.log1p(F.max(age)).alias("log_tenure"), F.log1p(F.sum(F.when(age >= 0, F.col("amount")))).alias("log_amount"),
        F.log1p(F.count_if(age.between(0, OUTLOOK_DAYS - 1))).alias("log_recent"),
        spent(age.between(0, OUTLOOK_DAYS - 1)).alias("recent_spend"), spent(age < 0).alias("next_spend")).where("log_days > 0")
    known = F.col("as_of") < last
    return past.withColumn("held_out", F.when(known, F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(5)) == 0)), known


def churn_risk(days: DataFrame, seed: int = 42) -> DataFrame:
    """Probability that a customer buys nothing in the 90 days after a date, as of the latest day and 90 days before it.

    `days` holds the rows of `customer_days` and is read several times, so it should be a written table.  A logistic
    regression over purchase history learns from the earlier date, whose outcome is known, leaving out a fifth of the
    customers (`held_out`), on whom it can be tested.  Without anything to learn from, everyone gets 0.5.
    """
    past, known = _histories(days, seed)
    rows = past.withColumn("churned", F.when(known, F.col("latest") <= F.col("as_of")))
    learn = rows.where("not held_out").select(F.col("churned").cast("double").alias("label"),
                                              array_to_vector(F.array(*HISTORY_FEATURES)).alias("features"))
    share = learn.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        probability = F.lit(0.5 if share is None else share)
    else:
        model = LogisticRegression(regParam=1e-3).fit(learn)
        score = sum((F.col(c) * float(w) for c, w in zip(HISTORY_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        probability = 1 / (1 + F.exp(-score))
    return rows.select("customer_id", "as_of", probability.alias("churn_probability"), "churned", "held_out")


def value_forecast(days: DataFrame, seed: int = 42) -> DataFrame:
    """What each customer will spend in the 90 days after a date, as of the latest day and 90 days before it.

    `days` holds the rows of `customer_days` and is read several times, so it should be a written table.  A linear
    regression over purchase history and recent spending learns from the earlier date, without the customers `held_out` for
    testing.  The few largest spenders would bend it, so spending counts in it up to the 99th percentile; customers who
    lately spent more than that are expected to spend the same again, times the trend among all such customers.  Without
    anything to learn from, everyone is expected to spend the same again.
    """
    past, known = _histories(days, seed)
    learn = past.where("not held_out")
    ceiling = float(learn.agg(F.percentile_approx("next_spend", 0.99, 10_000)).first()[0] or 0)
    capped = lambda c: F.least(F.col(c).cast("double"), F.lit(ceiling))
    large = F.col("recent_spend") > ceiling
    features = {"recent": capped("recent_spend"), "root": F.sqrt(F.greatest(capped("recent_spend"), F.lit(0)))}
    past = past.withColumns(features)
    names = [*HISTORY_FEATURES, *features]
    model_rows = learn.withColumns(features).where(~large).select(
        capped("next_spend").alias("label"), array_to_vector(F.array(*names)).alias("features"))
    before, after = (float(x or 0) for x in learn.where(large).agg(F.sum("recent_spend"), F.sum("next_spend")).first())
    expected = F.lit(0.0)
    if not model_rows.isEmpty():
        model = LinearRegression(regParam=1e-3).fit(model_rows)
        expected = sum((F.col(c) * float(w) for c, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    trend = after / before if before else 1.0
    expected = F.when(large, F.col("recent_spend").cast("double") * trend).otherwise(F.greatest(expected, F.lit(0.0)))
    return past.select("customer_id", "as_of", expected.alias("expected_spend"), F.when(known, F.col("next_spend")).alias("actual_spend"), "held_out")


def _best_products(most: int):
    """Score customers against a slab of similarities, whose rows come before them in each task's part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, slab = None, {}, None
        for batch in batches:
            parts, is_product = batch.column("part").to_numpy(), batch.column("product").is_valid().to_numpy(zero_copy_only=False)
            numbers, first = batch.column("numbers").values.to_numpy(), batch.column("numbers").offsets.to_numpy()
            customers, found, scores = [], [np.empty(0, dtype=np.int64)], [np.empty(0)]
            # Where another part begins, or its customers after its products.
            starts = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (is_product[1:] != is_product[:-1])][:len(parts)])
            for start, end in zip(starts, [*starts[1:], len(parts)]):
                if parts[start] != part:
                    part, rows, slab = parts[start], {}, None
                if is_product[start]:
                    for i in range(start, end):
                        rows[batch.column("product")[i].as_py()] = numbers[first[i]:first[i + 1]], batch.column("similar")[i].values.to_numpy()
                    continue
                if not rows:
                    continue  # none of the slab's products is ever bought with another
                if slab is None:
                    bought, others = np.array(sorted(rows)), np.unique(np.concatenate([n for n, _ in rows.values()]))
                    slab = np.zeros((len(bought), len(others)))
                    for i, p in enumerate(bought.tolist()):
                        slab[i, np.searchsorted(others, rows[p][0])] = rows[p][1]
                for i in range(start, end):
                    own = np.sort(numbers[first[i]:first[i + 1]])
                    row, column = (np.minimum(np.searchsorted(known, own), len(known) - 1) for known in (bought, others))
                    score = slab[row[bought[row] == own]].sum(axis=0)
                    score = np.floor(score * 1e9 + 0.5) / 1e9
                    score[column[others[column] == own]] = 0
                    least = np.partition(score, -most)[-most] if len(score) > most else 0
                    best = np.flatnonzero((score >= least) & (score > 0))
                    # Products are numbered in order of their ids, so a stable sort settles ties.
                    best = best[np.argsort(-score[best], kind="stable")[:most]]
                    customers += [i] * len(best)
                    found.append(others[best])
                    scores.append(score[best])
            yield pa.RecordBatch.from_arrays([batch.column("customer_id").take(pa.array(customers, pa.int64())), pa.array(np.concatenate(found)),
                                              pa.array(np.concatenate(scores))], ["customer_id", "number", "score"])
    return run


def product_recommendations(baskets: DataFrame, purchases: DataFrame, catalog: DataFrame, most: int = 10) -> DataFrame:
    """Products that each customer hasn't bought, by cosine similarity over baskets to those that it has.

    `purchases` has one row per customer_id and product_id bought.  The square of similarities over the catalogue is
    divided into slabs that fit a task, each of all products against some.  Every customer is scored against every slab,
    and the best of their best products are its recommendations, so neither catalogue nor customers have a limit.
    """
    known = catalog.select("product_id").where("product_id is not null").distinct().orderBy("product_id")
    products = written(known.select("product_id", F.monotonically_increasing_id().alias("number")))
    held = (baskets.select("invoice_no", F.explode("items").alias("product_id")).join(products, "product_id")
            .groupBy("invoice_no").agg(F.collect_list("number").alias("items")))
    pairs = written(held.select("items", F.explode("items").alias("p")).select("p", F.explode("items").alias("q")).groupBy("p", "q").count())
    alone = pairs.where("p = q").select(F.col("p").alias("number"), F.col("count").alias("alone"))
    similar = (pairs.where("p <> q").join(alone.withColumnsRenamed({"number": "p", "alone": "n_p"}), "p").join(alone.withColumnsRenamed({"number": "q", "alone": "n_q"}), "q")
               .select("p", "q", (F.col("count") / F.sqrt(F.col("n_p").cast("double") * F.col("n_q"))).alias("similarity")))
    bought = written(purchases.join(products, "product_id").groupBy("customer_id").agg(F.collect_set("number").alias("numbers")))

    slabs = max(1, math.ceil(products.count() ** 2 / SLAB))
    shares = max(math.ceil(2 * bought.sparkSession.sparkContext.defaultParallelism / slabs), math.ceil(bought.count() / CUSTOMERS_PER_TASK))
    slab = F.pmod(F.xxhash64("q"), F.lit(slabs)).cast("int")
    rows = similar.groupBy(slab.alias("slab"), "p").agg(F.collect_list(F.struct("q", "similarity")).alias("of"))
    each_share, each_slab = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shares, slabs))
    parts = rows.select("*", each_share.alias("share")).select(
        (F.col("slab") * shares + F.col("share")).alias("part"), F.lit(None).cast("string").alias("customer_id"), F.col("p").alias("product"),
        F.col("of.q").alias("numbers"), F.col("of.similarity").alias("similar")).union(
        bought.select("*", each_slab.alias("slab")).select(
            F.col("slab") * shares + F.pmod(F.xxhash64("customer_id"), F.lit(shares)).cast("int"), "customer_id", F.lit(None).cast("long"), "numbers",
            F.lit(None).cast("array<double>")))
    best = (parts.repartitionById(slabs * shares, "part").sortWithinPartitions("part", F.col("product").isNull())
            .mapInArrow(_best_products(most), "customer_id string, number long, score double"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "number"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= most).join(products, "number")
            .select("customer_id", "rank", "product_id", "score"))


def purchase_sequences(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sequences of products that at least `min_support` of all customers buy on later and later days.

    Sequences grow by one product at a time.  For each customer only the earliest day is kept on which it completes a
    frequent sequence: a product then follows if the customer buys it after that day, however long its history.
    """
    days = written(lines.where("customer_id is not null and invoice_date is not null and product_id <> ''")
                   .groupBy("customer_id", "product_id").agg(F.array_sort(F.collect_set("invoice_date")).alias("days")))
    n = days.select("customer_id").distinct().count()
    frequent = F.col("freq") >= min_count(min_support, n)
    number = F.monotonically_increasing_id()
    found = [written(days.groupBy("product_id").agg(F.count(F.lit(1)).alias("freq")).where(frequent)
                     .select(number.alias("number"), F.array("product_id").alias("sequence"), "freq"))]
    products = found[0].select(F.col("number").alias("next"), F.col("sequence")[0].alias("product_id"))
    bought = written(days.join(products, "product_id").select("customer_id", "next", "days", F.array_max("days").alias("last")))
    ends = bought.select("customer_id", F.col("next").alias("number"), F.col("days")[0].alias("end"))
    while not found[-1].isEmpty():
        later = ends.join(bought, "customer_id").where(F.col("last") > F.col("end"))
        counts = later.groupBy("number", "next").agg(F.count(F.lit(1)).alias("freq")).where(frequent)
        longer = written(counts.join(found[-1].select("number", "sequence"), "number").join(products, "next").select(
            F.col("number").alias("start"), "next", number.alias("number"), F.concat("sequence", F.array("product_id")).alias("sequence"), "freq"))
        day_after = F.array_min(F.filter("days", lambda day: day > F.col("end")))
        ends = written(later.withColumnRenamed("number", "start").join(longer.select("start", "next", "number"), ["start", "next"])
                       .select("customer_id", "number", day_after.alias("end")))
        found.append(longer.select("number", "sequence", "freq"))
    return reduce(DataFrame.union, found).select(
        "sequence", F.size("sequence").alias("length"), "freq", (F.col("freq") / F.lit(max(n, 1))).alias("support"))
