"""Test that stored table writes are atomic, idempotent and recoverable after a crash at any step."""

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from playtally.schemas import build_schema
from playtally.sources.folders import HadoopPath, TemporaryFolder
from playtally.sources.scratch import create_scratch_folder, scratch_root, scratch_scope
from playtally.sources.tables import StoredTable
from tests.stops import SimulatedCrash, stop_at
from tests.support import assert_rows_equal, list_input_files, make_df

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)
ROWS = [("a", MONDAY), ("b", MONDAY), ("c", TUESDAY), ("d", None)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.daily_table("letters", build_schema("letter"))
    return table.create(make_df(spark, ROWS, table.schema))


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.playbacks.read().isEmpty()
    assert (
        warehouse.playbacks.read([(MONDAY,)]).columns
        == warehouse.playbacks.schema.names
    )


def test_create_fails_if_table_exists(table):
    with pytest.raises(PySparkException, match="already exists"):
        table.create(table.read())


def test_replace_can_read_from_target_table_and_preserves_other_partitions(table):
    tuesday_files = list_input_files(table, (TUESDAY,))
    table.replace(table.read().filter("letter = 'a'"), [(MONDAY,), (None,)])
    assert_rows_equal(table.read(), [("a", MONDAY), ("c", TUESDAY)])
    assert list_input_files(table, (TUESDAY,)) == tuesday_files
    assert not list(Path(table.location, "journal/staged").iterdir())


def test_full_replace_preserves_unrelated_files_at_table_location(table):
    unrelated_file = Path(table.location, "notes.txt")
    unrelated_file.write_text("kept")
    table.replace(table.read().limit(0))
    assert table.read().isEmpty() and unrelated_file.exists()


def test_append_with_change_id_is_idempotent(spark, table):
    new_df = make_df(spark, [("a", MONDAY)], table.schema)
    assert [table.append(new_df, change="batch/1") for _ in range(2)] == [True, False]
    assert_rows_equal(table.read(), [*ROWS, ("a", MONDAY)])


def test_compaction_rewrites_only_partitions_exceeding_max_writes(spark, table):
    table.append(make_df(spark, [("a", MONDAY)], table.schema))
    tuesday_files = list_input_files(table, (TUESDAY,))
    table.compact([(MONDAY,), (TUESDAY,), (FRIDAY,)], max_writes=1)
    assert (
        len(list_input_files(table, (MONDAY,))) == 1
        and list_input_files(table, (TUESDAY,)) == tuesday_files
    )
    assert_rows_equal(table.read(), [*ROWS, ("a", MONDAY)])


def test_replace_publishes_staged_files_without_rewriting_them(table):
    with pytest.raises(SimulatedCrash), stop_at(StoredTable, "_publish"):
        table.replace(table.read().filter("letter = 'b'"), [(MONDAY,)], "trim", tally=1)
    staged_files = [
        file.name for file in Path(table.location, "journal").rglob("part-*")
    ]
    assert [
        Path(file).name for file in list_input_files(table, (MONDAY,))
    ] == staged_files
    assert (table.changes("tr"), table.tally("tr"), table.tally("other")) == (
        ["trim"],
        1,
        0,
    )


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("letter", raise_error("no").cast("string"))
        )
    assert_rows_equal(table.read(), ROWS)


def test_replace_is_atomic_when_crashing_before_each_move(spark, table):
    new_rows = [("a", MONDAY), ("e", FRIDAY), ("f", None)]
    partitions = [(MONDAY,), (TUESDAY,)]
    for num_moves in count():
        table_copy = replace(table, location=f"{table.location}-{num_moves}").create(
            table.read()
        )
        try:
            with stop_at(HadoopPath, "move_to", num_moves):
                table_copy.replace(make_df(spark, new_rows, table.schema), partitions)
            break
        except SimulatedCrash:
            assert_rows_equal(
                table_copy.read(), [*new_rows, ("d", None)] if num_moves else ROWS
            )
    assert num_moves == 6


def test_recovers_partition_deleted_during_interrupted_overwrite(table):
    with pytest.raises(SimulatedCrash), stop_at(StoredTable, "_publish"):
        table.replace(table.read().filter("letter = 'b'"), [(MONDAY,)])
    for file in Path(table.location, f"rows/event_date={MONDAY}").iterdir():
        file.unlink()
    assert_rows_equal(table.read(), ROWS[1:])


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    assert folder.startswith(scratch_root(spark)) and folder != create_scratch_folder(
        spark
    )


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outside = create_scratch_folder(spark)
    with scratch_scope():
        inside = create_scratch_folder(spark)
    assert (
        HadoopPath(spark, outside).exists() and not HadoopPath(spark, inside).exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "file:/only/on/this/machine"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=spark_context, conf=conf))
