"""Persist intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.folders import TemporaryFolder

_scratch_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where that is unset, it is a new folder in Spark's SQL warehouse, which a cluster shares too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        is_local_mode = sc.master == "local" or sc.master.startswith("local[")
        if warehouse_dir.startswith("file:") and not is_local_mode:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = TemporaryFolder(
            spark, f"{warehouse_dir}/playtally-scratch-{uuid4().hex}"
        )
        folder.remove_on_exit()
        root = folder.location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when its scope or the application exits."""
    folder = TemporaryFolder(spark, f"{scratch_root(spark)}/playtally-{uuid4().hex}")
    folder.remove_on_exit()
    _scratch_scope.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Besides truncating the lineage, this gives Spark the stored size, so it broadcasts the result
    only if it is small. The result can be read into another session, which micro-batches of a
    stateful stream need because their own session has adaptive query execution disabled.
    """
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably. Faster than :func:`materialize` for aggregates and iterations."""
    scratch_root(df.sparkSession)
    return df.checkpoint()
