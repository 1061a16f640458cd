"""Feature vectors from the columns of any keyed table."""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lofkit.functions.numeric import is_finite

log = logging.getLogger(__name__)


def feature_points(table: DataFrame, key: str, columns: list[str] | None = None, name: str = "table") -> DataFrame:
    """``id, features`` of the rows of ``table``, unscaled, in the order of ``columns``.

    Columns may be numeric, arrays of numbers, or dense or sparse ML vectors, whose values count as columns
    of their own and whose length must not vary. The default is every numeric column but ``key``. Rows with a missing or
    non-finite value are left out, and their number is logged.
    """
    if columns is None:
        columns = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType) and f.name != key]

    def values(column: str):
        kind, c = table.schema[column].dataType, F.col(f"`{column}`")
        if isinstance(kind, VectorUDT):
            return vector_to_array(c)
        return c.cast("array<double>") if isinstance(kind, T.ArrayType) else F.array(c.cast("double"))

    rows = table.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.concat(*map(values, columns)).alias("features"))
    usable = F.coalesce(F.forall("features", lambda x: x.isNotNull() & is_finite(x)), F.lit(False))
    left_out = rows.where(~usable).count()
    if left_out:
        log.warning("%s: left out %d rows with a missing or non-finite feature", name, left_out)
    return rows.where(usable)
