"""Solve the normal equations of a least-squares fit, given as a table of their non-zero entries.

An entry has the unknowns ``row`` and ``column``, which may be of any type, and a ``value``. One on the diagonal
also has its row's ``target``. The equations may be singular; any of their solutions gives the same fit.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardhouse.schema import DOUBLE, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.storage import materialize

# A dense matrix of so many unknowns takes 8 MB.
MAX_DENSE_UNKNOWNS = 1000

_TOLERANCE = 1e-11


def _solve_dense(entries: DataFrame, diagonal: DataFrame) -> DataFrame:
    known = sorted(diagonal.collect())
    place = {row.unknown: at for at, row in enumerate(known)}
    matrix = np.zeros((len(known), len(known)))
    for row, column, value in entries.select(
        "row", "column", "value"
    ).toLocalIterator():
        matrix[place[row], place[column]] = value
    scale = np.array([row.weight for row in known]) ** -0.5
    scaled = np.linalg.lstsq(
        matrix * np.outer(scale, scale),
        scale * [row.target for row in known],
        _TOLERANCE,
    )[0]
    schema = columns(unknown=diagonal.schema["unknown"].dataType, solution=DOUBLE)
    return create_small_dataframe(
        entries.sparkSession, zip(place, (scaled * scale).tolist()), schema
    )


def _solve_conjugate_gradient(entries: DataFrame, diagonal: DataFrame) -> DataFrame:
    """Every vector is a column of a table with a row per unknown, and the diagonal is the preconditioner."""
    residual = col("residual")
    direction = col("direction")
    weight = col("weight")
    state = diagonal.withColumns(
        {"solution": lit(0.0), "residual": col("target"), "direction": lit(0.0)}
    )
    initial = previous = error = state.agg(F.sum(residual**2 / weight)).first()[0] or 0
    while error > initial * _TOLERANCE**2:
        state = state.withColumn(
            "direction", residual / weight + error / previous * direction
        )
        products = entries.join(
            state.select(col("unknown").alias("column"), "direction"), "column"
        )
        images = products.groupBy(col("row").alias("unknown")).agg(
            F.sum(col("value") * direction).alias("image")
        )
        state = materialize(state.join(images, "unknown"), "gradients")
        step = error / state.agg(F.sum(direction * col("image"))).first()[0]
        moved = {
            "solution": col("solution") + step * direction,
            "residual": residual - step * col("image"),
        }
        state = state.withColumns(moved).drop("image")
        previous = error
        error = state.agg(F.sum(residual**2 / weight)).first()[0]
    return state.select("unknown", "solution")


def solve(entries: DataFrame, max_dense: int = MAX_DENSE_UNKNOWNS) -> DataFrame:
    """``(unknown, solution)``, without the unknowns whose entries are all 0.

    A small system is solved in memory. A larger one stays in tables, which takes a few jobs per iteration.
    """
    entries = materialize(entries.filter(col("value") != 0), "equations")
    on_diagonal = entries.filter(col("row") == col("column"))
    diagonal = on_diagonal.select(
        col("row").alias("unknown"), col("value").alias("weight"), "target"
    )
    method = (
        _solve_dense if diagonal.count() <= max_dense else _solve_conjugate_gradient
    )
    return materialize(method(entries, diagonal), "solution")
