"""Hash signatures against their formula, and searches that don't depend on other neighbourhood sizes."""

from __future__ import annotations

import math
import os

from lofkit.operators.lsh import hash_coefficients, lsh_index
from lofkit.plans import csv


def test_signatures_follow_their_formula(spark):
    rows, width, seed = [(1, [0.5, -3.0, 9.25]), (2, [-7.5, 0.0, 1e3])], 2.5, 99
    found = lsh_index(spark.createDataFrame(rows, "id long, features array<double>"), width, seed, with_signature=True).collect()
    a, u = hash_coefficients(seed, 3)
    assert len(found) == 20 and all(0 <= x < 1 for x in u)
    for r in found:
        x = dict(rows)[r["id"]]
        for i, value in enumerate(r["signature"]):
            n = r["table_id"] * 64 + i
            assert value == math.floor((sum(p * q for p, q in zip(a[n], x)) + u[n] * width) / width)


def test_scores_at_one_k_do_not_depend_on_the_others(spark, data_root, out_dir):
    tables = os.path.join(data_root, "sf0.001")
    both = csv.csv_lof_sweep_independent(spark, tables, [5, 8], 50.0, out_root=f"{out_dir}/both").where("k = 5")
    alone = csv.csv_lof_sweep_independent(spark, tables, [5], 50.0, out_root=f"{out_dir}/alone")
    rows = [{(r["dataset"], r["id"]): r["lof"] for r in found.collect()} for found in (both, alone)]
    assert rows[0].keys() == rows[1].keys() and len(rows[0]) > 0
    assert all(math.isclose(x, rows[1][i], rel_tol=1e-9) or x != x for i, x in rows[0].items())
