"""Tables written with a folder for each value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task sorts by folder, about.
ROWS_PER_TASK = 1 << 18


def write_folders(rows: DataFrame, column: str, folders: int, path: str, mode: str = "errorifexists") -> None:
    """Write ``rows`` to ``path`` with a folder for each of the about ``folders`` values of ``column``.

    Spark sorts what a task writes by folder, and a task may read very many rows from well
    compressed files. Many rows are therefore dealt out first, so that a task's share does
    not grow with the input; a folder with more rows is shared by several tasks.
    """
    parts = -(-rows.count() // ROWS_PER_TASK)
    if parts > rows.sparkSession.sparkContext.defaultParallelism:
        share = F.pmod(F.xxhash64(*rows.columns), F.lit(-(-parts // folders)))
        rows = rows.repartition(parts, column, share)
    rows.write.mode(mode).partitionBy(column).parquet(path)
