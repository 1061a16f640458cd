"""Customer ordering behaviour: which customers order least like their nearest peers.

Each customer becomes a point of three features computed from ``orders``: the number of
orders, the mean order value and the largest order (both in units of 100,000). Summing whole
cents makes the mean independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofkit.operators.cells import few_dimension_knn
from lofkit.operators.knn import complete_short_lists, fitted_approx_knn
from lofkit.operators.ordering import score_order, top_n, with_positions
from lofkit.operators.scoring import lof, lof_sweep_shared, normalize_ks
from lofkit.session import materialize
from lofkit.sources.tables import read_table
from lofkit.plans import sql_parts as Q

FEATURES = ["order_count", "mean_value", "max_value"]


def order_features(orders: DataFrame) -> DataFrame:
    """``o_custkey, order_count, mean_value, max_value`` per non-null customer key."""
    cents = F.round(F.col("o_totalprice") * 100).cast("bigint")
    return (
        orders.where(F.col("o_custkey").isNotNull())
        .groupBy("o_custkey")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(cents).alias("_cents"),
            F.max("o_totalprice").alias("_max"),
        )
        .select(
            F.col("o_custkey").cast("bigint").alias("o_custkey"),
            F.col("_n").cast("double").alias("order_count"),
            (F.col("_cents").cast("double") / F.col("_n") / F.lit(1e7)).alias("mean_value"),
            (F.col("_max") / F.lit(1e5)).alias("max_value"),
        )
    )


def customer_points(orders: DataFrame) -> DataFrame:
    """Customers with all three features, as ``id, features``."""
    f = order_features(orders)
    ok = F.col("mean_value").isNotNull() & F.col("max_value").isNotNull()
    return f.where(ok).select(
        F.col("o_custkey").alias("id"), F.array(*[F.col(c) for c in FEATURES]).alias("features")
    )


def customer_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_features(read_table(spark, tables_dir, "orders"))


def customer_scores(orders: DataFrame, k: int = 10) -> DataFrame:
    """``id, lof`` with exact neighbours."""
    edges = materialize(few_dimension_knn(customer_points(orders), k))
    return lof(edges, k)


def customer_order_lof(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Customers in ascending outlier score, numbered from 1 (outliers last)."""
    scores = customer_scores(read_table(spark, tables_dir, "orders"), k)
    ranked = with_positions(scores, score_order())
    return ranked.select("pos", F.col("id").alias("o_custkey"), "lof")


def customer_order_lof_lsh(spark: SparkSession, tables_dir: str, k: int = 10,
                           width: float | None = None, seed: int = 7) -> DataFrame:
    """Hashed search at ``width`` (default: fitted to the data); lists shorter than k are completed by exact search."""
    pts = materialize(customer_points(read_table(spark, tables_dir, "orders")))
    edges = fitted_approx_knn(pts, k, width, seed)
    edges = materialize(complete_short_lists(edges, pts, k, search=few_dimension_knn))
    return lof(edges, k).select(F.col("id").alias("o_custkey"), "lof")


def customer_order_lof_sweep(spark: SparkSession, tables_dir: str,
                             ks=(5, 10, 20)) -> DataFrame:
    """Scores for several k from one exact search at the largest k."""
    ks = normalize_ks(ks)
    pts = customer_points(read_table(spark, tables_dir, "orders"))
    edges = materialize(few_dimension_knn(pts, ks[0]))
    return lof_sweep_shared(edges, ks).select(
        F.col("k").cast("int").alias("k"), F.col("id").alias("o_custkey"), "lof"
    )


def customer_top_outliers(spark: SparkSession, tables_dir: str, n: int = 20,
                          k: int = 10) -> DataFrame:
    """The n highest-scoring customers (NaN excluded) with their features."""
    orders = read_table(spark, tables_dir, "orders")
    scores = customer_scores(orders, k).where(~F.isnan("lof"))
    top = top_n(scores, n, [F.col("lof").desc(), F.col("id").asc()])
    feats = order_features(orders)
    return top.join(feats, top["id"] == feats["o_custkey"]).select(
        "rank", "o_custkey", "lof", *FEATURES
    ).orderBy("rank")


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
_CUSTOMER_FEATURES = """customer_features AS (
  SELECT CAST(o_custkey AS BIGINT) AS o_custkey, CAST(count(*) AS DOUBLE) AS order_count,
         CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS DOUBLE) / count(*) / 1e7
             AS mean_value,
         max(o_totalprice) / 1e5 AS max_value
  FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
),
pts AS (
  SELECT o_custkey AS id, [order_count, mean_value, max_value] AS features
  FROM customer_features WHERE mean_value IS NOT NULL AND max_value IS NOT NULL
)"""

CUSTOMER_ORDER_FEATURES_SQL = f"""WITH {_CUSTOMER_FEATURES}
SELECT * FROM customer_features"""

CUSTOMER_ORDER_LOF_SQL = f"""WITH {_CUSTOMER_FEATURES},
{Q.exact_edges("pts", 10)},
{Q.lof_stages(10)}
SELECT row_number() OVER (ORDER BY lof, id) AS pos, id AS o_custkey, lof FROM lof"""

CUSTOMER_ORDER_LOF_LSH_SQL = f"""WITH {_CUSTOMER_FEATURES},
{Q.exact_edges("pts", 10)},
{Q.lof_stages(10)}
SELECT id AS o_custkey, lof FROM lof"""

CUSTOMER_ORDER_LOF_SWEEP_SQL = f"""WITH {_CUSTOMER_FEATURES},
{Q.exact_edges("pts", 20)},
multi AS (SELECT e.*, t.k FROM edges e, (VALUES (5), (10), (20)) t(k) WHERE e.rank <= t.k),
{Q.lof_stages("k", ["k"], "multi")}
SELECT CAST(k AS INTEGER) AS k, id AS o_custkey, lof FROM lof"""

CUSTOMER_TOP_OUTLIERS_SQL = f"""WITH {_CUSTOMER_FEATURES},
{Q.exact_edges("pts", 10)},
{Q.lof_stages(10)}
SELECT CAST(row_number() OVER (ORDER BY lof DESC, id) AS INTEGER) AS rank, id AS o_custkey,
       lof, order_count, mean_value, max_value
FROM lof JOIN customer_features f ON f.o_custkey = lof.id
WHERE NOT isnan(lof)
ORDER BY lof DESC, id LIMIT 20"""
