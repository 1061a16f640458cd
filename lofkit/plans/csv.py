"""Scoring CSV datasets: validation, numbering, neighbour search and per-k outputs.

Every CSV dataset is its own point set. Datasets with any invalid line are rejected before
scoring and reported with their first bad line. Scores are computed for several k from one
search at the largest k (truncating a nearest-first list gives the list of a smaller k).
"""

from __future__ import annotations

import logging
import os
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lofkit.operators import scoring as S
from lofkit.operators.knn import exact_knn, fitted_approx_knn
from lofkit.operators.lsh import DEFAULT_SEED
from lofkit.operators.ordering import score_order, top_n, with_positions
from lofkit.operators.reports import explain_points
from lofkit.session import materialize, output_root
from lofkit.sources import csv_lines as C
from lofkit.sources.tables import read_table
from lofkit.sources.text_output import write_scores_by_k, write_scores_text
from lofkit.plans import sql_parts as Q

log = logging.getLogger(__name__)

DEFAULT_KS = (5, 10, 20)
SCOPE = ["dataset"]


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "csv_lines")


def read_csv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.read_cells(_lines(spark, tables_dir))


def cast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cast_cells(_lines(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.assemble(_lines(spark, tables_dir))


def feature_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dimensions(_lines(spark, tables_dir))


def with_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.with_row_id(_lines(spark, tables_dir)).select("dataset", "file_name", "line_no", "id")


def csv_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate(_lines(spark, tables_dir))


def load_points(lines: DataFrame, out_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validated, numbered points of every valid dataset and the rejected datasets.

    Each rejected dataset is logged with its first invalid line. With ``out_path`` the point
    table is written there as parquet (failing if it exists) and read back.
    """
    report = materialize(C.validate(lines))
    rejected = C.rejected_datasets(report)
    for r in rejected.orderBy("dataset").toLocalIterator():  # one partition at a time
        log.warning("rejected dataset %s: %d invalid lines, first at %s line %d", r.dataset,
                    r.invalid_lines, r.first_bad_file, r.first_bad_line_no)
    pts = C.csv_points(lines, report)
    if out_path:
        pts.write.mode("errorifexists").parquet(out_path)
        pts = lines.sparkSession.read.parquet(out_path)
    else:
        pts = materialize(pts)
    return pts, rejected


def csv_to_points(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    path = out_path or os.path.join(output_root(spark), f"points-{uuid.uuid4().hex}")
    pts, _ = load_points(_lines(spark, tables_dir), path)
    return pts


def csv_files_to_points(spark: SparkSession, path: str) -> DataFrame:
    """Numbered feature vectors of every valid dataset in a folder with one subfolder of headerless CSV
    files per dataset. Each rejected dataset is logged with its first invalid line."""
    return load_points(C.read_csv_folder(spark, path))[0].select("dataset", "id", "features")


def sweep_scores(points: DataFrame, ks, width=None, seed=DEFAULT_SEED, exact=False,
                 scope=SCOPE) -> DataFrame:
    """``scope + [k, id, lof]`` from one search at the largest k."""
    ks = S.normalize_ks(ks)
    if exact:
        edges = exact_knn(points, ks[0], scope)
    else:
        edges = fitted_approx_knn(points, ks[0], width, seed, scope)
    edges = materialize(edges)
    return S.lof_sweep_shared(edges, ks, scope).select(
        *scope, F.col("k").cast("int").alias("k"), "id", "lof")


def csv_lof_sweep_exact(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                        out_root: str | None = None) -> DataFrame:
    """Exact LOF of every valid dataset at each k; one sorted output per k is written."""
    pts, _ = load_points(_lines(spark, tables_dir))
    scores = materialize(sweep_scores(pts, ks, exact=True))
    root = out_root or os.path.join(output_root(spark), f"csv-exact-{uuid.uuid4().hex}")
    write_scores_by_k(scores, root, ks, group_cols=SCOPE)
    return scores


def csv_lof_sweep_export(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                         width: float | None = None, seed: int = DEFAULT_SEED,
                         out_root: str | None = None) -> DataFrame:
    """Hashed LOF of every valid dataset at each k, written as ``LOF<z>`` per k (z = 0 for
    the largest k), each dataset one sorted file of ``(id,lof)`` lines."""
    pts, _ = load_points(_lines(spark, tables_dir))
    scores = materialize(sweep_scores(pts, ks, width, seed))
    root = out_root or os.path.join(output_root(spark), f"csv-lsh-{uuid.uuid4().hex}")
    write_scores_by_k(scores, root, ks, group_cols=SCOPE)
    return scores


def csv_lof_sweep_shared_search(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                                width: float | None = None, seed: int = DEFAULT_SEED,
                                out_root: str | None = None) -> DataFrame:
    """One hashed search per dataset at the largest k; smaller k use prefixes of its lists."""
    return csv_lof_sweep_export(spark, tables_dir, ks, width, seed, out_root)


def csv_lof_sweep_independent(spark: SparkSession, tables_dir: str, ks=DEFAULT_KS,
                              width: float | None = None, seed: int = DEFAULT_SEED,
                              out_root: str | None = None) -> DataFrame:
    """Hashed LOF with a search of its own for each k, so that one unlucky search can't affect
    every k. Each k draws its hashes from a seed made of ``seed`` and k."""
    pts, _ = load_points(_lines(spark, tables_dir))
    scores = materialize(S.lof_sweep_independent(
        lambda k: fitted_approx_knn(pts, k, width, zlib.crc32(f"{seed} {k}".encode()), SCOPE), ks, SCOPE))
    root = out_root or os.path.join(output_root(spark), f"csv-independent-{uuid.uuid4().hex}")
    write_scores_by_k(scores, root, ks, group_cols=SCOPE)
    return scores


def single_dataset_points(spark, tables_dir, dataset):
    lines = _lines(spark, tables_dir)
    if dataset is None:
        report = C.validate(lines)
        dataset = report.where(F.col("status") == "valid").agg(F.min("dataset")).first()[0]
        if dataset is None:
            raise ValueError("no valid CSV dataset")
    lines = lines.where(F.col("dataset") == dataset)
    pts, rejected = load_points(lines)
    bad = rejected.first()
    if bad is not None:
        raise ValueError(f"dataset {dataset} is rejected: first invalid line is "
                         f"{bad.first_bad_file} line {bad.first_bad_line_no}")
    return dataset, pts


def trace_point(edges: DataFrame, k: int, point_id: int = 0) -> DataFrame:
    """How one point's score arose: its neighbours, their k-distances and densities, the
    reachability distances, its own k-distance, density and score, and the ratio sum and
    count."""
    spark = edges.sparkSession
    watch = spark.createDataFrame([(int(point_id),)], "id long")
    rows = explain_points(edges, watch, k)
    ratio = F.when(F.col("neighbor_lrd").isNotNull() & F.col("lrd").isNotNull(),
                   F.col("neighbor_lrd") / F.col("lrd"))
    w = Window.partitionBy("id")
    return rows.withColumn("ratio_sum", F.sum(ratio).over(w)).withColumn(
        "ratio_count", F.count(ratio).over(w))


def csv_lof_single_k_trace(spark: SparkSession, tables_dir: str, dataset: str | None = None,
                           k: int = 10, width: float | None = None,
                           seed: int = DEFAULT_SEED, show: bool = True) -> DataFrame:
    """Sorted hashed scores of one dataset at one k, with a trace of point 0."""
    dataset, pts = single_dataset_points(spark, tables_dir, dataset)
    edges = materialize(fitted_approx_knn(pts.drop("dataset"), k, width, seed))
    trace = trace_point(edges, k, 0)
    if trace.limit(1).count() == 0:
        log.warning("point 0 of %s has no neighbour list; it cannot be traced", dataset)
    elif show:
        trace.orderBy("rank").show(truncate=False)
    scores = S.lof(edges, k)
    ranked = with_positions(scores, score_order())
    if show:
        ranked.orderBy("pos").show()
    return ranked.select("pos", "id", "lof")


def csv_lof_sweep_preview(spark: SparkSession, tables_dir: str, dataset: str | None = None,
                          ks=DEFAULT_KS, width: float | None = None,
                          seed: int = DEFAULT_SEED, out_root: str | None = None,
                          show: bool = True) -> DataFrame:
    """Multi-k hashed scores of one dataset, writing ``newfile<z>.txt`` per k, with previews
    of the first list's size and the five lowest scores at each k."""
    ks = S.normalize_ks(ks)
    dataset, pts = single_dataset_points(spark, tables_dir, dataset)
    edges = materialize(fitted_approx_knn(pts.drop("dataset"), ks[0], width, seed))
    scores = materialize(S.lof_sweep_shared(edges, ks).select(
        F.col("k").cast("int").alias("k"), "id", "lof"))
    root = out_root or os.path.join(output_root(spark), f"preview-{uuid.uuid4().hex}")
    for z, k in enumerate(ks):
        if show:
            first = S.within_k(edges, k).where(
                F.col("id") == edges.agg(F.min("id")).first()[0]).count()
            log.warning("k=%d: first neighbour list holds %d entries", k, first)
            top_n(scores.where(F.col("k") == k), 5, score_order()).show()
        write_scores_text(scores.where(F.col("k") == k), os.path.join(root, f"newfile{z}.txt"))
    return scores


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
READ_CSV_CELLS_SQL = f"""WITH {Q.CSV_CELLS}
SELECT dataset, file_name, line_no, cells FROM cells"""

CAST_FEATURES_SQL = f"""WITH {Q.CSV_CELLS}
SELECT file_name, line_no, CAST(p.i - 1 AS INTEGER) AS pos,
       CASE WHEN regexp_full_match(cells[p.i],
                 '[ \t]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
             AND coalesce(isfinite(TRY_CAST(trim(cells[p.i], ' ' || chr(9)) AS DOUBLE)), false)
            THEN TRY_CAST(trim(cells[p.i], ' ' || chr(9)) AS DOUBLE) END AS value
FROM cells, LATERAL (SELECT unnest(range(1, len(cells) + 1)) AS i) p"""

ASSEMBLE_FEATURES_SQL = f"""WITH {Q.CSV_CELLS},
vals AS (
  SELECT dataset, file_name, line_no, list_transform(cells, lambda x:
      CASE WHEN regexp_full_match(x,
                 '[ \t]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
             AND coalesce(isfinite(TRY_CAST(trim(x, ' ' || chr(9)) AS DOUBLE)), false)
           THEN TRY_CAST(trim(x, ' ' || chr(9)) AS DOUBLE) END) AS features
  FROM cells
)
SELECT * FROM vals WHERE list_bool_and(list_transform(features, lambda x: x IS NOT NULL))"""

FEATURE_DIMENSION_SQL = f"""WITH {Q.CSV_CELLS}
SELECT dataset, CAST(dimension AS INTEGER) AS dimension,
       CAST(min(len(cells)) AS INTEGER) AS min_cells, CAST(max(len(cells)) AS INTEGER) AS max_cells,
       count(*) FILTER (WHERE len(cells) <> dimension) AS ragged_lines
FROM cells JOIN firsts USING (dataset) GROUP BY dataset, dimension"""

WITH_ROW_ID_SQL = """SELECT dataset, file_name, line_no,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) - 1 AS id
FROM csv_lines"""

CSV_VALIDATION_REPORT_SQL = f"""WITH {Q.CSV_CELLS}
SELECT * FROM report"""

CSV_TO_POINTS_SQL = f"""WITH {Q.CSV_CELLS}
SELECT dataset, id, features FROM csv_points"""

CSV_LOF_SWEEP_EXACT_SQL = f"""WITH {Q.CSV_CELLS},
{Q.exact_edges("csv_points", 20, ["dataset"])},
multi AS (SELECT e.*, t.k FROM edges e, (VALUES (5), (10), (20)) t(k) WHERE e.rank <= t.k),
{Q.lof_stages("k", ["dataset", "k"], "multi")}
SELECT dataset, CAST(k AS INTEGER) AS k, id, lof FROM lof"""

CSV_LOF_SWEEP_EXPORT_SQL = CSV_LOF_SWEEP_EXACT_SQL
CSV_LOF_SWEEP_SHARED_SEARCH_SQL = CSV_LOF_SWEEP_EXACT_SQL
