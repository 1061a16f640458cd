"""Headerless numeric CSV datasets, one row per physical line.

The input table has ``dataset, file_name, line_no, line``; a dataset is a folder of files.
A line is split at every comma (no quoting) after dropping one final carriage return. A cell
is a number when, after trimming ASCII spaces and tabs, it is a finite decimal (optional sign,
digits with an optional point, optional exponent). A dataset's dimension is the cell count
of its first line (by file name in binary order, then line number); a dataset with any line
that does not hold exactly that many numbers is rejected as a whole.

Points are numbered 0..n-1 per dataset by file name and line number. The numbering is built
from per-chunk counts and running offsets, so no task ever sees a whole dataset, and it does
not depend on how the files were split or read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from lofkit.functions.numeric import DECIMAL_CELL, is_finite
from lofkit.session import materialize

ROW_CHUNK = 1 << 16
_STRICT = DECIMAL_CELL[:-1] + r"\z"


def split_cells(line: Column) -> Column:
    """The line minus one final ``\\r``, split at every comma, cells kept as text."""
    return F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)


def cell_value(cell: Column) -> Column:
    """The cell as a double, or null unless it is a finite decimal number."""
    v = F.when(cell.rlike(_STRICT), F.regexp_extract(cell, _STRICT, 1).cast("double"))
    return F.when(is_finite(v), v)


def read_cells(lines: DataFrame) -> DataFrame:
    """``dataset, file_name, line_no, cells``: every line, nothing cast or dropped."""
    return lines.select("dataset", "file_name", "line_no", split_cells(F.col("line")).alias("cells"))


def cast_cells(lines: DataFrame) -> DataFrame:
    """One row per line and cell position: ``file_name, line_no, pos, value``."""
    c = read_cells(lines).select("file_name", "line_no", F.posexplode("cells").alias("pos", "_c"))
    return c.select("file_name", "line_no", F.col("pos").cast("int").alias("pos"),
                    cell_value(F.col("_c")).alias("value"))


def line_values(cells: Column) -> Column:
    return F.transform(cells, lambda c: cell_value(c))


def assemble(lines: DataFrame) -> DataFrame:
    """Fully numeric lines as unscaled vectors: ``dataset, file_name, line_no, features``."""
    v = read_cells(lines).select("dataset", "file_name", "line_no",
                                 line_values(F.col("cells")).alias("features"))
    return v.where(F.forall("features", lambda x: x.isNotNull()))


def dimensions(lines: DataFrame) -> DataFrame:
    """Per dataset: ``dimension`` (cell count of the first line), ``min_cells``, ``max_cells``
    and ``ragged_lines`` (lines of another cell count)."""
    c = read_cells(lines).select("dataset", "file_name", "line_no",
                                 F.size("cells").alias("_n"))
    first = c.groupBy("dataset").agg(
        F.min(F.struct("file_name", "line_no", "_n")).alias("_f"),
        F.min("_n").alias("min_cells"), F.max("_n").alias("max_cells"),
        F.count(F.lit(1)).alias("_lines"),
    ).select("dataset", F.col("_f._n").alias("dimension"), "min_cells", "max_cells", "_lines")
    per_size = c.groupBy("dataset", "_n").agg(F.count(F.lit(1)).alias("_c"))
    at_dim = per_size.join(first.select("dataset", F.col("dimension").alias("_n")),
                           ["dataset", "_n"]).select("dataset", "_c")
    return first.join(at_dim, "dataset", "left").select(
        "dataset", F.col("dimension").cast("int").alias("dimension"),
        F.col("min_cells").cast("int").alias("min_cells"),
        F.col("max_cells").cast("int").alias("max_cells"),
        (F.col("_lines") - F.coalesce("_c", F.lit(0))).cast("bigint").alias("ragged_lines"),
    )


def with_row_id(lines: DataFrame, chunk: int = ROW_CHUNK) -> DataFrame:
    """Adds ``id``: 0..n-1 per dataset by (file_name, line_no), without gaps.

    Lines are grouped in chunks of ``chunk`` consecutive line numbers of one file; a running
    total of chunk sizes (a window over the small count table) gives each chunk's first id,
    and a rank inside the chunk gives the rest.
    """
    keyed = lines.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(chunk)))
    counts = keyed.groupBy("dataset", "file_name", "_chunk").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("dataset").orderBy("file_name", "_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    wr = Window.partitionBy("dataset", "file_name", "_chunk").orderBy("line_no")
    ranked = keyed.withColumn("_r", F.row_number().over(wr))
    return ranked.join(offsets, ["dataset", "file_name", "_chunk"]).withColumn(
        "id", (F.col("_off") + F.col("_r") - 1).cast("bigint")
    ).drop("_chunk", "_r", "_off")


def line_kinds(lines: DataFrame) -> DataFrame:
    """Number of lines and first line number per dataset, file, cell count and whether all cells are numbers."""
    return read_cells(lines).select(
        "dataset", "file_name", "line_no", F.size("cells").alias("_n"),
        F.forall("cells", lambda c: cell_value(c).isNotNull()).alias("_numbers"),
    ).groupBy("dataset", "file_name", "_n", "_numbers").agg(
        F.count(F.lit(1)).alias("_c"), F.min("line_no").alias("line_no"))


def validate(lines: DataFrame) -> DataFrame:
    """Per dataset: files, lines, dimension, invalid_lines, first bad line and status.

    Lines are counted per file, cell count and whether all cells are numbers; only those counts are moved.
    """
    return validate_kinds(line_kinds(lines))


def validate_kinds(kinds: DataFrame) -> DataFrame:
    """:func:`validate` from :func:`line_kinds`, which may be those of several parts of the lines."""
    first = F.min(F.struct("file_name", "line_no", "_n")).over(Window.partitionBy("dataset"))
    marked = kinds.withColumn("dimension", first["_n"]).withColumn(
        "_ok", (F.col("_n") == F.col("dimension")) & F.col("_numbers"))
    bad = F.when(~F.col("_ok"), F.struct("file_name", "line_no"))
    rep = marked.groupBy("dataset").agg(
        F.countDistinct("file_name").alias("files"),
        F.sum("_c").alias("lines"),
        F.first("dimension").alias("dimension"),
        F.sum(F.when(~F.col("_ok"), F.col("_c")).otherwise(0)).alias("invalid_lines"),
        F.min(bad).alias("_b"),
    )
    return rep.select(
        "dataset", "files", "lines", F.col("dimension").cast("int").alias("dimension"),
        F.col("invalid_lines").cast("bigint").alias("invalid_lines"),
        F.col("_b.file_name").alias("first_bad_file"),
        F.col("_b.line_no").alias("first_bad_line_no"),
        F.when(F.col("invalid_lines") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
        .alias("status"),
    )


def csv_points(lines: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """``dataset, id, features`` for every line of every valid dataset."""
    report = report if report is not None else validate(lines)
    ok = report.where(F.col("status") == "valid").select("dataset")
    kept = lines.join(F.broadcast(ok), "dataset", "left_semi")  # one name per dataset
    numbered = with_row_id(kept)
    return numbered.select(
        "dataset", "id", line_values(split_cells(F.col("line"))).alias("features")
    )


def rejected_datasets(report: DataFrame) -> DataFrame:
    """The rejected datasets of a validation report, each with its first invalid line."""
    return report.where(F.col("status") == "rejected").select(
        "dataset", "invalid_lines", "first_bad_file", "first_bad_line_no"
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files in ``path/<dataset>/``: ``dataset, file_name, line_no, line``.

    Only a line feed ends a line; blank lines and the first one count. Large files are read in blocks by
    several tasks: a line's number is its rank in its block plus the lines of the file's earlier blocks.
    Names of datasets may start with ``_`` or a dot; folders of those names inside a dataset are skipped.
    """
    meta = F.col("_metadata")
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    try:  # Spark passes over such folders unless they are named
        files = read.text([path, os.path.join(path, "[_.]*", "*")])
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        files = read.text(path)
    rows = files.where(~meta["file_path"].rlike("/_(temporary|spark_metadata)/")).select(
        F.col("value").alias("line"), meta["file_path"].alias("_path"),
        meta["file_block_start"].alias("_block"), F.monotonically_increasing_id().alias("_at"))
    rows = materialize(rows)
    counts = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).drop("_c")
    rank = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_at"))
    parts = F.split(F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B"))), "/")
    dataset, name = F.element_at(parts, -2), F.element_at(parts, -1)
    return rows.withColumn("_rank", rank).join(counts, ["_path", "_block"]).select(
        dataset.alias("dataset"), F.concat(dataset, F.lit("/"), name).alias("file_name"),
        (F.col("_before") + F.col("_rank")).cast("bigint").alias("line_no"), "line")
