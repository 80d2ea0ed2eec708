"""Helpers for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType


def usable(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> tuple[DataFrame, int]:
    """(id, vector, other columns) of the rows that can be compared, and the vectors' length.

    Left out are rows without an id and vectors that are null, zero, hold null
    or non-finite components, or have another length than most.  Vectors of
    floats stay so, which halves what is shuffled; others become doubles.
    """
    kind = "array<float>" if vectors.schema[vector_col].dataType == ArrayType(FloatType()) else "array<double>"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector"), *others)
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = most.n if most else 1
    return rows.where(F.size("vector") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(float, copy=False)
