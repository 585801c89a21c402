"""Read-only Parquet sources: individual tables and snapshots of all six input tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.functions.times import run_dates
from playtally.operators.days import filter_day
from playtally.sources.objects import ObjectTable
from playtally.sources.tables import StoredTable
from playtally.sources.warehouse import Warehouse

# Default run date and target date (the previous day) for snapshot queries.
DEFAULT_RUN_DATE = date(2024, 3, 2)
DEFAULT_DAY = run_dates(DEFAULT_RUN_DATE).target_date

_WAREHOUSE_TABLE_NAMES = {
    "manifests": "manifests",
    "segments": "segments",
    "content_catalog": "catalog",
    "playback_history": "playbacks",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Validate the column names and types of the Parquet data at ``path`` against ``schema``.

    Without this check, a missing column would silently be read as nulls.
    """
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return  # The directory has no files yet.
        raise
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")


def scan_table(
    spark: SparkSession, path: str, schema: StructType, verify: bool = False
) -> DataFrame:
    """Read a Parquet file or directory with its declared schema.

    Jobs set ``verify`` to validate the input schema before writing any output.
    """
    if verify:
        require_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


@dataclass(frozen=True)
class Snapshot:
    """A directory containing each of the service's tables as ``NAME.parquet``.

    A warehouse root can also be used for the logs, catalog and playbacks. These are opened as
    stored tables, so any interrupted commit is recovered before reading.
    """

    spark: SparkSession
    folder: str
    verify: bool = False

    @property
    def manifests(self) -> DataFrame:
        """The manifest log, with one row per playback start request."""
        return self._scan("manifests", schemas.MANIFESTS)

    def manifests_of(self, day: date) -> DataFrame:
        """Return the manifests that reference ``day``, with partition pruning for a warehouse."""
        stored_table = self._stored("manifests")
        manifests_df = stored_table.read() if stored_table else self.manifests
        return filter_day(manifests_df, day).select(schemas.MANIFESTS.names)

    @property
    def segments(self) -> DataFrame:
        """The segment log, with one row per media segment request."""
        return self._scan("segments", schemas.SEGMENTS)

    @property
    def catalog(self) -> DataFrame:
        """Metadata for the content loaded so far."""
        return self._scan("content_catalog", schemas.CATALOG)

    @property
    def routes(self) -> DataFrame:
        """The mapping from channel code to bucket and folder."""
        return self._scan("routes", schemas.ROUTES)

    @property
    def objects(self) -> DataFrame:
        """The contents of the metadata store, with one row per object."""
        return self._scan("xml_objects", schemas.OBJECTS)

    @property
    def store(self) -> ObjectTable:
        """The metadata store, for lookups by key."""
        return ObjectTable(self.objects)

    @property
    def playbacks(self) -> DataFrame:
        """The playbacks written by previous nightly runs."""
        return self._scan("playback_history", schemas.PLAYBACKS)

    def path(self, name: str) -> str:
        """Return the data path of the named table."""
        stored_table = self._stored(name)
        return (
            f"{stored_table.location}/rows"
            if stored_table
            else f"{self.folder}/{name}.parquet"
        )

    def _stored(self, name: str) -> StoredTable | None:
        if name not in _WAREHOUSE_TABLE_NAMES:
            return None
        table = getattr(
            Warehouse(self.spark, self.folder), _WAREHOUSE_TABLE_NAMES[name]
        )
        return table if table.exists() else None

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return scan_table(self.spark, self.path(name), schema, self.verify)
