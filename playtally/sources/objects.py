"""Object stores that hold the suppliers' metadata documents."""

from __future__ import annotations

import errno
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType

from playtally.schemas import extend_schema


class ObjectStore(Protocol):
    """Interface for looking up objects by ``bucket`` and ``object_key``."""

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows of ``keys_df`` whose object exists, adding its bytes as ``body``."""


@dataclass(frozen=True)
class ObjectTable:
    """An object store backed by a table with one row per object."""

    objects: DataFrame

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Inner-join the objects, so a small ``keys_df`` is broadcast and no body is shuffled."""
        return keys_df.join(self.objects, ["bucket", "object_key"])


@dataclass(frozen=True)
class ObjectFolder:
    """An object store backed by files at ``root/bucket/object_key``.

    ``root`` is a path shared by all executors, or a URI that Arrow supports (``s3://``, ``gs://``,
    ``hdfs://``). Tasks open only the requested files, ``threads`` at a time. The store is never
    listed, so its size doesn't affect performance.
    """

    root: str
    threads: int = 8

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Fetch objects, skipping missing files. Other I/O errors fail the task for a retry."""
        root = self.root if ":/" in self.root else os.path.abspath(self.root)
        threads = self.threads

        def fetch_objects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(root)

            def read_object(bucket: str, key: str) -> bytes | None:
                # Keys come from request logs, so guard against path traversal out of the bucket.
                if "\0" in key or {"", ".", ".."} & set(key.split("/")):
                    return None
                path = "/".join(part for part in (base_path, bucket, key) if part)
                try:
                    with fs.open_input_stream(path, compression=None) as stream:
                        return stream.readall()
                except (FileNotFoundError, NotADirectoryError):
                    return None
                except OSError as error:
                    if error.errno == errno.ENAMETOOLONG:
                        return None
                    if fs.get_file_info(path).type == FileType.Directory:
                        return None
                    raise

            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    keys = batch["bucket"].to_pylist(), batch["object_key"].to_pylist()
                    bodies = pa.array(list(pool.map(read_object, *keys)), pa.binary())
                    yield batch.append_column("body", bodies)

        # Keys are small but each costs a request, so size-based partitioning gives too few tasks.
        num_partitions = keys_df.sparkSession.sparkContext.defaultParallelism
        return (
            keys_df.dropna(subset=["bucket", "object_key"])
            .repartition(num_partitions, "object_key")
            .mapInArrow(fetch_objects, extend_schema(keys_df.schema, body=BinaryType()))
            .filter(col("body").isNotNull())
        )
