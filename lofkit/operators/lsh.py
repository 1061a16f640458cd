"""p-stable locality-sensitive hashing for Euclidean distance.

Each point gets one bucket in each of ``num_tables`` tables. A bucket is a signature of
``signature_length`` values ``floor((a . x + b) / w)``, with ``a`` standard Gaussian and ``b``
uniform on [0, w) (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004). Two points are
candidates when their whole signatures agree in at least one table.

The coefficients depend only on the seed and the dimension, so a point set hashes the same way
in every run and in every task. Hashing runs in Arrow batches; the table rows are produced by
Spark from arrays of per-table bucket keys. A bucket key is a pair of 64-bit multiply-add
hashes of the signature, so unequal signatures share a key with negligible probability.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lofkit.session import ship_package

NUM_TABLES = 10
SIGNATURE_LENGTH = 64
DEFAULT_SEED = 20170101


@lru_cache(maxsize=256)
def hash_coefficients(seed: int, dim: int, num_tables: int = NUM_TABLES,
                      signature_length: int = SIGNATURE_LENGTH):
    """Gaussian projections (tables*length, dim) and unit offsets (tables*length,)."""
    s = int(seed) & 0xFFFFFFFFFFFFFFFF
    rng = np.random.default_rng(
        np.random.SeedSequence([s & 0xFFFFFFFF, s >> 32, dim, num_tables, signature_length])
    )
    a = rng.standard_normal((num_tables * signature_length, dim))
    u = rng.random(num_tables * signature_length)
    return a, u


@lru_cache(maxsize=8)
def _key_multipliers(signature_length: int):
    rng = np.random.default_rng(np.random.SeedSequence([0x5EED, signature_length]))
    m = rng.integers(0, 2**63, size=(2, signature_length), dtype=np.int64).astype(np.uint64)
    return m | np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    return h


def signatures(x: np.ndarray, width: float, seed: int, num_tables: int = NUM_TABLES,
               signature_length: int = SIGNATURE_LENGTH) -> np.ndarray:
    """Integer signatures of shape (n, num_tables, signature_length)."""
    a, u = hash_coefficients(seed, x.shape[1], num_tables, signature_length)
    proj = x @ a.T + u * width
    return np.floor(proj / width).astype(np.int64).reshape(len(x), num_tables, signature_length)


def bucket_keys(sig: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit keys per (point, table) from the signature values."""
    m = _key_multipliers(sig.shape[2])
    s = sig.astype(np.uint64)
    with np.errstate(over="ignore"):
        k1 = _mix((s * m[0]).sum(axis=2, dtype=np.uint64))
        k2 = _mix((s * m[1]).sum(axis=2, dtype=np.uint64))
    return k1.view(np.int64), k2.view(np.int64)


def _hash_batches(width_col, seed_col, width, seed, num_tables, signature_length, emit_sig):
    def run(batches):
        for pdf in batches:
            n = len(pdf)
            k1 = np.zeros((n, num_tables), dtype=np.int64)
            k2 = np.zeros((n, num_tables), dtype=np.int64)
            sigs = [None] * n
            if n:
                dims = np.array([len(f) for f in pdf["features"]])
                ws = pdf[width_col].to_numpy(float) if width_col else np.full(n, float(width))
                ss = (pdf[seed_col].to_numpy() if seed_col else np.full(n, seed)).astype(object)
                key = pd.DataFrame({"d": dims, "w": ws, "s": [int(v) for v in ss]})
                for (d, w, s), idx in key.groupby(["d", "w", "s"], sort=False).indices.items():
                    x = np.stack([np.asarray(pdf["features"].iat[i], dtype=float) for i in idx])
                    sig = signatures(x, w, s, num_tables, signature_length)
                    a, b = bucket_keys(sig)
                    k1[idx] = a
                    k2[idx] = b
                    if emit_sig:
                        for j, i in enumerate(idx):
                            sigs[i] = sig[j].tolist()
            out = pdf.copy()
            out["_k1"] = list(k1)
            out["_k2"] = list(k2)
            if emit_sig:
                out["_sig"] = sigs
            yield out

    return run


def hash_points(points: DataFrame, width=None, seed=DEFAULT_SEED, *, width_col=None,
                seed_col=None, num_tables: int = NUM_TABLES,
                signature_length: int = SIGNATURE_LENGTH,
                with_signature: bool = False) -> DataFrame:
    """The input rows plus ``_k1`` and ``_k2``: arrays of each table's two bucket keys (and
    ``_sig``, the per-table signatures, when asked).

    ``width`` and ``seed`` are constants, or taken per row from ``width_col`` / ``seed_col``
    (a null seed means the default).
    """
    if width_col is None and (width is None or not width > 0):
        raise ValueError(f"bucket width must be positive, got {width!r}")
    ship_package(points.sparkSession)
    src = points
    if seed_col is not None:
        src = src.withColumn(seed_col, F.coalesce(F.col(seed_col), F.lit(DEFAULT_SEED)))
    fields = list(src.schema.fields) + [
        T.StructField("_k1", T.ArrayType(T.LongType())),
        T.StructField("_k2", T.ArrayType(T.LongType())),
    ]
    if with_signature:
        fields.append(T.StructField("_sig", T.ArrayType(T.ArrayType(T.LongType()))))
    fn = _hash_batches(width_col, seed_col, width, seed, num_tables, signature_length,
                       with_signature)
    return src.mapInPandas(fn, T.StructType(fields))


def explode_tables(hashed: DataFrame, keep_features: bool = True) -> DataFrame:
    """One row per point and table from :func:`hash_points` output."""
    with_sig = "_sig" in hashed.columns
    zipped = [F.col("_k1"), F.col("_k2")] + ([F.col("_sig")] if with_sig else [])
    keep = [c for c in hashed.columns if c not in ("_k1", "_k2", "_sig")
            and (keep_features or c != "features")]
    exploded = hashed.select(*keep, F.posexplode(F.arrays_zip(*zipped)).alias("table_id", "_z"))
    cols = [
        *keep,
        F.col("table_id").cast("int").alias("table_id"),
        F.col("_z._k1").alias("key1"),
        F.col("_z._k2").alias("key2"),
    ]
    if with_sig:
        cols.append(F.col("_z._sig").alias("signature"))
    return exploded.select(*cols)


def lsh_index(points: DataFrame, width=None, seed=DEFAULT_SEED, *, width_col=None,
              seed_col=None, num_tables: int = NUM_TABLES,
              signature_length: int = SIGNATURE_LENGTH, keep_features: bool = True,
              with_signature: bool = False) -> DataFrame:
    """One row per point and hash table: the input columns plus ``table_id``, ``key1``,
    ``key2`` (the bucket) and, when asked, the ``signature`` values."""
    hashed = hash_points(points, width, seed, width_col=width_col, seed_col=seed_col,
                         num_tables=num_tables, signature_length=signature_length,
                         with_signature=with_signature)
    return explode_tables(hashed, keep_features)
