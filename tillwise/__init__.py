"""tillwise: retail sales analytics on Spark.

From a product catalogue, a shopper register and an invoice feed, the package
builds a line-item fact table and computes revenue and basket figures,
breakdowns by mall, category, demographics and time, customer
recency/frequency/monetary features, k-means customer segments chosen by
silhouette, PCA projections, and market-basket association rules.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, joins, aggregations and windows, so Catalyst plans it
and the work is spread over the cluster.
"""

__version__ = "0.1.0"
