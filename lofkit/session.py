"""Session-level helpers: materialising shared intermediate tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
    return d or None


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage.

    With a checkpoint folder configured the table is written there (reliable checkpoint,
    survives executor loss without recomputing the neighbour search); otherwise it is
    persisted to memory and disk, and lost blocks are recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def output_root(spark: SparkSession) -> str:
    """Where jobs write outputs when no path is given: ``lofkit.output.dir`` if set, else a
    folder inside the shared checkpoint folder."""
    d = spark.conf.get("lofkit.output.dir", None)
    if d:
        return d
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set lofkit.output.dir or spark.checkpoint.dir to write outputs")
    return base.rstrip("/") + "/lofkit-outputs"


def ship_package(spark: SparkSession) -> None:
    """Makes ``lofkit`` importable in Python workers by shipping it as a zip file.

    Needed when the package is on the driver's path but not installed where the workers run;
    calling it again in the same session does nothing.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_lofkit_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="lofkit-"), "lofkit.zip")
    with zipfile.ZipFile(out, "w") as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(out)
    sc._lofkit_shipped = True
