"""CSV export of monthly play and watch time statements per channel."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    left,
    lit,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.types import LongType

from playtally.functions.ids import count_distinct_viewers, is_non_empty
from playtally.functions.numbers import total
from playtally.functions.times import with_event_date, year_month
from playtally.schemas import build_schema
from playtally.sources.folders import HadoopPath
from playtally.sources.tables import empty_dataframe

STATEMENTS = build_schema(
    "channel",
    "month",
    "mso",
    "content_id",
    "title",
    plays=LongType(),
    viewers=LongType(),
    watched_seconds=LongType(),
)

# Quotes are escaped by doubling and whitespace is preserved. Null is written as an empty field,
# and an empty string as "".
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def monthly_statements(playbacks: DataFrame) -> DataFrame:
    """Aggregate plays, viewers and watch time by channel, month, operator and content."""
    channel = when(is_non_empty("channel"), col("channel")).otherwise("unknown")
    month = year_month(col("event_date"))
    return (
        with_event_date(playbacks)
        .groupBy(channel.alias("channel"), month.alias("month"), "mso", "content_id")
        .agg(
            F.max("title").alias("title"),
            count("*").alias("plays"),
            count_distinct_viewers().alias("viewers"),
            total("watched_seconds").alias("watched_seconds"),
        )
    )


def export_statements(statements: DataFrame, export_path: str) -> None:
    """Write CSV partitioned by ``for_channel`` and ``for_month``, overwriting the previous export.

    Channel names can contain any character, so the partition value is the sanitized name plus
    a hash; the original name is in the files. An existing partition that no longer has rows is
    overwritten with a header-only file. Nothing else under ``export_path`` is modified.
    """
    sanitized_channel = left(regexp_replace("channel", "[^A-Za-z0-9-]+", "_"), lit(60))
    partition_columns = {
        "for_channel": concat_ws(
            "-", sanitized_channel, left(sha2("channel", 256), lit(12))
        ),
        "for_month": col("month"),
    }
    root = HadoopPath(statements.sparkSession, export_path)
    previous_files = {
        folder: folder.names() for folder in _list_statement_folders(root)
    }
    output_df = statements.select(STATEMENTS.names)
    (
        output_df.withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
        .write.partitionBy(*partition_columns)
        .options(**_CSV_FORMAT, partitionOverwriteMode="dynamic")
        .csv(export_path, mode="overwrite")
    )
    for folder, file_names in previous_files.items():
        if folder.names() == file_names:
            output_df.limit(0).write.options(**_CSV_FORMAT).csv(
                folder.location, mode="overwrite"
            )


def _list_statement_folders(root: HadoopPath) -> list[HadoopPath]:
    channel_folders = [
        root / name for name in root.names() if name.startswith("for_channel=")
    ]
    return [
        folder / name
        for folder in channel_folders
        for name in folder.names()
        if name.startswith("for_month=")
    ]


def read_statements(spark: SparkSession, export_path: str) -> DataFrame:
    """Read exported statements back exactly as they were written."""
    partition_paths = [
        folder.location
        for folder in _list_statement_folders(HadoopPath(spark, export_path))
    ]
    if not partition_paths:
        return empty_dataframe(spark, STATEMENTS)
    # With the default nullValue (the empty string), a quoted "" would also be read as null.
    reader = spark.read.options(**_CSV_FORMAT, multiLine=True, nullValue=uuid4().hex)
    return reader.schema(STATEMENTS).csv(partition_paths)
