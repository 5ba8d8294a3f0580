"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmill.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    This cuts the lineage: later steps read files that every executor sees, so
    a lost executor costs a re-read and never a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Store ``df`` in the given order and add ``position``, from 1 over all rows.

    Each task numbers the rows of its own range; what is summed up in one place is one
    count per task.
    """
    rows = stored(df.orderBy(*order).withColumn("at_", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("task_", F.shiftright("at_", 33))
    before = Window.orderBy("task_").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("task_").count().select("task_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before_"))
    position = F.col("before_") + F.col("at_").bitwiseAND(2**33 - 1) + 1
    return rows.join(F.broadcast(sizes), "task_").select(*df.columns, position.alias("position"))
