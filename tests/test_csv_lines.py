"""CSV line parsing, validation and numbering on small invented datasets."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lofkit.sources import csv_lines as C

SCHEMA = "dataset string, file_name string, line_no long, line string"


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cells_and_values(spark):
    # Invented lines covering spaces, exponents, CRLF endings and junk tokens.
    df = lines(spark, [
        ("a", "a/part-0.csv", 1, "1, 2.5e3,-3\r"),
        ("a", "a/part-0.csv", 2, ""),
        ("a", "a/part-0.csv", 3, "1,,2"),
        ("a", "a/part-0.csv", 4, "\t+4.,.5 ,1E2"),
        ("a", "a/part-0.csv", 5, "NaN,inf,−1"),
        ("a", "a/part-0.csv", 6, " 1,1e999,7"),
    ])
    cells = {r.line_no: r.cells for r in C.read_cells(df).collect()}
    assert cells[1] == ["1", " 2.5e3", "-3"]
    assert cells[2] == [""]
    assert cells[3] == ["1", "", "2"]
    vals = {(r.line_no, r.pos): r.value for r in C.cast_cells(df).collect()}
    assert [vals[(1, i)] for i in range(3)] == [1.0, 2500.0, -3.0]
    assert vals[(2, 0)] is None and vals[(3, 1)] is None
    assert [vals[(4, i)] for i in range(3)] == [4.0, 0.5, 100.0]
    assert all(vals[(5, i)] is None for i in range(3))
    assert vals[(6, 0)] is None and vals[(6, 1)] is None and vals[(6, 2)] == 7.0


def test_mostly_zero_rows_are_ordinary_vectors(spark):
    df = lines(spark, [("z", "z/p.csv", 1, "1,0,0,0,0"), ("z", "z/p.csv", 2, "0,0,0,0,0")])
    got = {r.line_no: r.features for r in C.assemble(df).collect()}
    assert got == {1: [1.0, 0, 0, 0, 0], 2: [0.0] * 5}


def test_validation_names_first_bad_line(spark):
    # Invented datasets: one clean, one with a header line, one ragged, one with junk.
    df = lines(spark, [
        ("ok", "ok/b.csv", 1, "1,2"), ("ok", "ok/a.csv", 1, "3,4"), ("ok", "ok/a.csv", 2, "5,6"),
        ("hdr", "hdr/a.csv", 1, "x,y"), ("hdr", "hdr/a.csv", 2, "1,2"),
        ("rag", "rag/a.csv", 1, "1,2,3"), ("rag", "rag/a.csv", 2, "1,2"),
        ("rag", "rag/b.csv", 1, "1,2,3,4"),
        ("junk", "junk/a.csv", 1, "1,2"), ("junk", "junk/a.csv", 2, "1,n/a"),
        ("junk", "junk/a.csv", 3, "1, 2"),
    ])
    rep = {r.dataset: r for r in C.validate(df).collect()}
    assert rep["ok"].status == "valid" and rep["ok"].files == 2 and rep["ok"].dimension == 2
    assert rep["ok"].first_bad_file is None
    assert (rep["hdr"].status, rep["hdr"].first_bad_line_no) == ("rejected", 1)
    assert rep["rag"].invalid_lines == 2
    assert (rep["rag"].first_bad_file, rep["rag"].first_bad_line_no) == ("rag/a.csv", 2)
    assert (rep["junk"].invalid_lines, rep["junk"].first_bad_line_no) == (1, 2)
    dims = {r.dataset: r for r in C.dimensions(df).collect()}
    assert (dims["rag"].dimension, dims["rag"].min_cells, dims["rag"].max_cells,
            dims["rag"].ragged_lines) == (3, 2, 4, 2)
    pts = C.csv_points(df).collect()
    assert {r.dataset for r in pts} == {"ok"}
    assert {r.id: r.features for r in pts} == {0: [3.0, 4.0], 1: [5.0, 6.0], 2: [1.0, 2.0]}


def test_row_ids_do_not_depend_on_splits(spark):
    rows = []
    for f, n in (("d/part-00002.csv", 7), ("d/part-00000.csv", 40), ("d/part-00001.csv", 3)):
        rows += [("d", f, i, f"{i},{len(f)}") for i in range(1, n + 1)]
    df = lines(spark, rows)
    base = {(r.file_name, r.line_no): r.id for r in C.with_row_id(df).collect()}
    assert sorted(base.values()) == list(range(50))
    assert base[("d/part-00000.csv", 1)] == 0 and base[("d/part-00001.csv", 1)] == 40
    assert base[("d/part-00002.csv", 7)] == 49
    for parts, chunk in ((1, 4), (7, 3), (13, 1 << 16)):
        shuffled = df.repartition(parts, F.rand(seed=parts))
        got = {(r.file_name, r.line_no): r.id for r in C.with_row_id(shuffled, chunk).collect()}
        assert got == base


def test_identical_lines_stay_separate_points(spark):
    df = lines(spark, [("r", "r/a.csv", i, "1,1") for i in range(1, 6)])
    pts = C.csv_points(df).collect()
    assert sorted(r.id for r in pts) == [0, 1, 2, 3, 4]
    assert all(r.features == [1.0, 1.0] and not any(math.isnan(x) for x in r.features)
               for r in pts)


def test_no_task_gets_all_lines_of_a_dataset(spark):
    # Invented datasets: b has a short line and a word, each in a file of its own.
    rows = [("a", "a/1.csv", i, f"{i},2") for i in range(30)] + [("b", "b/2.csv", i, "1,2,3") for i in range(9)] + [
        ("b", "b/2.csv", 9, "1,2"), ("b", "b/3.csv", 4, "1,x,3"), ("b", "b/3.csv", 5, "1,2,3")]
    report = C.validate(lines(spark, rows))
    assert {tuple(r) for r in report.collect()} == {
        ("a", 1, 30, 2, 0, None, None, "valid"), ("b", 2, 12, 3, 2, "b/2.csv", 9, "rejected")}
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()  # only counts are moved
    points = C.csv_points(lines(spark, rows), report.localCheckpoint())
    assert {(r.dataset, r.id) for r in points.collect()} == {("a", i) for i in range(30)}
    plan = points._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "strategy=broadcast" in plan
