"""Scaling a matrix to given row and column totals.

Each row and each column gets one factor, found by satisfying rows and columns
in turn.  The matrix is a table of its non-zero cells plus one constant added
to every cell, so a step joins and sums stored cells only, and the constant
enters through the total of the factors.  Factors are written with
``checkpoint()`` at each step, which keeps plans one step long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _factors(cells: DataFrame, totals: DataFrame, mine: str, other: str, factors: DataFrame, added: float) -> DataFrame:
    """The factor of each row of ``totals`` that gives it its total under the other side's ``factors``."""
    spread = added * (factors.agg(F.sum("factor")).first()[0] or 0.0)
    sums = cells.join(factors, other).groupBy(mine).agg(F.sum(F.col("n") * F.col("factor")).alias("held"))
    factor = F.col("total") / (F.coalesce("held", F.lit(0.0)) + spread)
    return totals.join(sums, mine, "left").select(mine, factor.alias("factor")).checkpoint()


def balance(
    cells: DataFrame, rows: DataFrame, columns: DataFrame, added: float, tolerance: float = 1e-8, most_steps: int = 1000
) -> tuple[DataFrame, DataFrame]:
    """Factors of rows (``row``, ``factor``) and columns (``column``, ``factor``).

    ``cells`` has ``row``, ``column`` and ``n``; ``rows`` and ``columns`` have a positive
    ``total`` each, with equal sums.  Cells times both factors, ``added`` included,
    sum to each total within ``tolerance`` of its value.  ``added`` must be positive:
    then the factors exist and steps approach them.
    """
    across = columns.select("column", F.lit(1.0).alias("factor"))
    down = _factors(cells, rows, "row", "column", across, added)
    for _ in range(most_steps):
        across = _factors(cells, columns, "column", "row", down, added)
        # Columns now hold their totals; rows are off by as much as their factors still change.
        before, down = down, _factors(cells, rows, "row", "column", across, added)
        change = F.max(F.abs(F.col("factor") / F.col("old") - 1))
        off = down.join(before.withColumnRenamed("factor", "old"), "row").agg(change).first()[0]
        if off is None or off <= tolerance:
            return down, across
    raise RuntimeError(f"totals are still missed after {most_steps} steps")
