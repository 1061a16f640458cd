"""Scoring neighbour lists delivered by an external search.

Every job reads ``neighbor_lists``, keeps one list per point (see
:func:`lofkit.sources.neighbor_lists.distinct_lists`) and applies the LOF steps with the
short-list rules: a point with fewer than k entries has no k-distance, reachability and
density use only neighbours that have one, and the score uses only neighbours with a density.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofkit.operators import scoring as S
from lofkit.operators.ordering import score_order, top_n, with_positions
from lofkit.session import materialize, output_root
from lofkit.sources.neighbor_lists import distinct_lists, list_edges, truncate_lists
from lofkit.sources.tables import read_table
from lofkit.sources.text_output import score_lines, write_scores_by_k, write_scores_text
from lofkit.plans import sql_parts as Q


def given_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_lists(read_table(spark, tables_dir, "neighbor_lists"))


def given_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(list_edges(given_lists(spark, tables_dir)))


def _as_point(df: DataFrame, *cols) -> DataFrame:
    return df.select(F.col("id").alias("point_id"), *cols)


def neighbor_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = list_edges(given_lists(spark, tables_dir))
    return _as_point(e, "rank", "neighbor_id", "distance")


def truncate_neighbors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return truncate_lists(given_lists(spark, tables_dir), k)


def complete_neighborhoods(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    lists = given_lists(spark, tables_dir)
    size = F.size("neighbors")
    return lists.where(size >= k).select("point_id", "dataset", size.alias("list_size"))


def k_distance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return _as_point(S.k_distance(given_edges(spark, tables_dir), k), "k_distance")


def reachability_distance(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    r = S.reachability_distance(given_edges(spark, tables_dir), k)
    return _as_point(r, "rank", "neighbor_id", "reach_distance")


def local_reachability_density(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    d = S.local_reachability_density(given_edges(spark, tables_dir), k)
    return _as_point(d, "lrd", "edges_used")


def density_from_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    arrays = read_table(spark, tables_dir, "reach_arrays")
    return S.density_from_arrays(arrays).select("point_id", "lrd")


def lists_to_reach_arrays(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    r = S.reachability_distance(given_edges(spark, tables_dir), k)
    entry = F.struct("rank", "reach_distance")
    return r.groupBy("id").agg(F.sort_array(F.collect_list(entry)).alias("_r")).select(
        F.col("id").alias("point_id"),
        F.transform("_r", lambda e: e["reach_distance"]).alias("reach_distances"),
    )


def neighbor_densities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    p = S.neighbor_densities(given_edges(spark, tables_dir), k)
    return _as_point(p, "rank", "neighbor_id", "lrd", "neighbor_lrd")


def lof_from_densities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    st = S.lof_stages(given_edges(spark, tables_dir), k)
    return _as_point(st["lof"], "lof", "pairs_used")


def list_scores(edges: DataFrame, k: int) -> DataFrame:
    """``id, k_distance, lrd, lof`` for every point with a score."""
    st = S.lof_stages(edges, k)
    return (
        st["lof"].join(st["lrd"].select("id", "lrd"), "id")
        .join(st["k_distance"], "id", "left")
        .select("id", "k_distance", "lrd", "lof")
    )


def lof_from_lists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return _as_point(list_scores(given_edges(spark, tables_dir), k), "k_distance", "lrd", "lof")


def lof_sweep_from_lists(spark: SparkSession, tables_dir: str, ks=(5, 10, 20)) -> DataFrame:
    s = S.lof_sweep_shared(given_edges(spark, tables_dir), ks)
    return s.select(F.col("k").cast("int").alias("k"), F.col("id").alias("point_id"), "lof")


def sort_scores(spark: SparkSession, tables_dir: str, k: int = 10, n: int | None = None):
    scores = S.lof(given_edges(spark, tables_dir), k)
    if n is not None:
        top = top_n(scores, n, score_order(), name="pos")
        return top.select(F.col("pos").cast("bigint").alias("pos"),
                          F.col("id").alias("point_id"), "lof")
    ranked = with_positions(scores, score_order())
    return ranked.select("pos", F.col("id").alias("point_id"), "lof")


def write_scores_text_job(spark: SparkSession, tables_dir: str, k: int = 10,
                          path: str | None = None, single_file: bool = False) -> DataFrame:
    """Writes ``(point_id,lof)`` lines in ascending order, to one file when asked; returns the lines."""
    scores = materialize(S.lof(given_edges(spark, tables_dir), k))
    path = path or os.path.join(output_root(spark), f"scores-{uuid.uuid4().hex}")
    write_scores_text(scores, path, single_file)
    lines = with_positions(scores, score_order())
    return lines.select("pos", score_lines("id", "lof").alias("line"))


def write_scores_by_k_job(spark: SparkSession, tables_dir: str, ks=(5, 10, 20),
                          path: str | None = None) -> DataFrame:
    """Writes one sorted output per k named ``LOF<z>`` (z = 0 for the largest k)."""
    scores = materialize(S.lof_sweep_shared(given_edges(spark, tables_dir), ks))
    path = path or os.path.join(output_root(spark), f"sweep-{uuid.uuid4().hex}")
    write_scores_by_k(scores, path, ks)
    ks = S.normalize_ks(ks)
    names = F.element_at(
        F.create_map(*[x for z, k in enumerate(ks) for x in (F.lit(k), F.lit(f"LOF{z}"))]),
        F.col("k"),
    )
    lines = with_positions(scores, score_order(), ["k"])
    return lines.select(
        names.alias("output_name"), F.col("k").cast("int").alias("k"), "pos",
        score_lines("id", "lof").alias("line"),
    )


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
NEIGHBOR_EDGES_SQL = f"""WITH {Q.LISTS}
SELECT id AS point_id, rank, neighbor_id, distance FROM edges"""

TRUNCATE_NEIGHBORS_SQL = f"""WITH {Q.LISTS}
SELECT point_id, neighbors[1:5] AS neighbors, CAST(len(neighbors[1:5]) AS INTEGER) AS list_size
FROM lists"""

COMPLETE_NEIGHBORHOODS_SQL = f"""WITH {Q.LISTS}
SELECT point_id, dataset, CAST(len(neighbors) AS INTEGER) AS list_size FROM lists
WHERE len(neighbors) >= 10"""

K_DISTANCE_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT id AS point_id, k_distance FROM kd"""

REACHABILITY_DISTANCE_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT id AS point_id, rank, neighbor_id, reach_distance FROM reach"""

LOCAL_REACHABILITY_DENSITY_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT id AS point_id, lrd, edges_used FROM lrd"""

DENSITY_FROM_ARRAYS_SQL = """SELECT point_id,
  CASE WHEN reach_distances IS NULL
            OR list_bool_or(list_transform(reach_distances, lambda x: x IS NULL)) THEN NULL
       WHEN len(reach_distances) = 0 THEN 'NaN'::DOUBLE
       WHEN list_sum(reach_distances) = 0 THEN 'Infinity'::DOUBLE
       ELSE len(reach_distances) / list_sum(reach_distances) END AS lrd
FROM reach_arrays"""

LISTS_TO_REACH_ARRAYS_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT id AS point_id, list(reach_distance ORDER BY rank) AS reach_distances
FROM reach GROUP BY id"""

NEIGHBOR_DENSITIES_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT id AS point_id, rank, neighbor_id, lrd, neighbor_lrd FROM pairs"""

LOF_FROM_DENSITIES_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT id AS point_id, lof, pairs_used FROM lof"""

LOF_FROM_LISTS_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT lof.id AS point_id, kd.k_distance, lrd.lrd, lof.lof
FROM lof JOIN lrd USING (id) LEFT JOIN kd USING (id)"""

LOF_SWEEP_FROM_LISTS_SQL = f"""WITH {Q.LISTS},
multi AS (SELECT e.*, t.k FROM edges e, (VALUES (5), (10), (20)) t(k) WHERE e.rank <= t.k),
{Q.lof_stages("k", ["k"], "multi")}
SELECT CAST(k AS INTEGER) AS k, id AS point_id, lof FROM lof"""

SORT_SCORES_SQL = f"""WITH {Q.LISTS},
{Q.lof_stages(10)}
SELECT row_number() OVER (ORDER BY lof, id) AS pos, id AS point_id, lof FROM lof"""
