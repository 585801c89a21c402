"""Expand counted rows back into duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence


def repeat_rows(df: DataFrame, copies: Column, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``copies`` times, distributing large counts across tasks in chunks."""
    remaining = col("_copies") - col("_done")
    return (
        df.withColumn("_copies", copies.cast("long"))
        .filter(col("_copies") > 0)
        .withColumn("_done", explode(sequence(lit(0), col("_copies") - 1, lit(chunk))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_done"
        )
        .withColumn("_copy", explode(sequence(lit(1), least(remaining, lit(chunk)))))
        .select(df.columns)
    )
