"""Test reading tables, publishing outputs and updating versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwing.errors import SchemaMismatchError, StorageError
from ledgerwing.session import tune_shuffle_partitions
from ledgerwing.sources import outputs, scratch
from ledgerwing.sources.files import Location
from ledgerwing.sources.keyed import KeyedTable
from ledgerwing.sources.tables import validate_table_schemas
from ledgerwing.sources.versioned import VersionedTable
from tests.compare import explain_plan
from tests.tables import make_df


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def numbers(spark):
    return lambda *values: make_df(spark, "id long", [(value,) for value in values])


@pytest.fixture
def open_table(spark, tmp_path):
    def open_versioned_table(partitioned=True, **options) -> VersionedTable:
        partition_expr = F.floor(F.col("id") / 10) if partitioned else None
        return VersionedTable(
            Location(spark, str(tmp_path / "table")),
            "id long",
            partition_expr,
            **options,
        )

    return open_versioned_table


def test_schema_validation_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(pa.table({"faa": ["AAA"], "tz": [1]}), tmp_path / "airports.parquet")
    with pytest.raises(
        SchemaMismatchError, match="tz should be double but is bigint; tzone"
    ):
        validate_table_schemas(spark, str(tmp_path), ["airports"])


def test_publish_does_not_overwrite_existing_output(spark, numbers, tmp_path):
    location = Location(spark, (tmp_path / "out").as_uri())
    outputs.publish(numbers(1, 2), location)
    outputs.publish(numbers(3), location)
    assert ids(spark.read.parquet(location.path)) == [1, 2]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(1, numPartitions=1).select(
        F.raise_error("stop").cast("int").alias("x")
    )
    with pytest.raises(Exception, match="stop"):
        outputs.publish(failing_df, Location(spark, str(tmp_path / "out")))
    assert list(tmp_path.iterdir()) == []


def test_publish_fails_without_deleting_unrelated_files_in_target(
    spark, numbers, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(StorageError, match="not a finished output"):
        outputs.publish(numbers(1), Location(spark, str(tmp_path)))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_snapshots_are_keyed_by_inputs_and_settings(spark, tmp_path):
    source = tmp_path / "input"
    source.write_text("one")
    target = Location(spark, str(tmp_path / "target"))
    first = outputs.open_snapshot(target, [str(source)], "a")
    with pytest.raises(StorageError):
        outputs.get_current_snapshot(spark, target.path)
    outputs.commit_snapshot(first)
    assert outputs.open_snapshot(target, [str(source)], "a") == first
    assert outputs.open_snapshot(target, [str(source)], "b") != first

    source.write_text("changed")
    second = outputs.open_snapshot(target, [str(source)], "a")
    Path(second.path).mkdir()
    assert outputs.get_current_snapshot(spark, target.path) == first.path
    outputs.commit_snapshot(second)
    assert outputs.get_current_snapshot(spark, target.path) == second.path


def test_replace_overwrites_only_affected_partitions(open_table, numbers):
    table = open_table()
    assert ids(table.read()) == []
    table.append(numbers(1, 2, 11, 21))
    table.replace(numbers(12))
    table.append(numbers(13, 3))
    table.replace(numbers())
    reopened = open_table()
    assert reopened.next_version == 4
    assert ids(reopened.read()) == [1, 2, 3, 12, 13, 21]
    assert ids(reopened.read(partitions={"1", "9"})) == [12, 13]


def test_look_up_pushes_down_key_range_per_partition(open_table, numbers):
    table = open_table()
    assert ids(table.look_up(numbers(1), "id")) == []
    table.append(numbers(*range(40)))
    result = table.look_up(numbers(3, 5, 38), "id")
    assert ids(result) == [3, 4, 5, 38] and "LessThanOrEqual(id,5)" in explain_plan(
        result
    )
    assert ids(table.look_up(numbers(), "id")) == []


def test_version_replay_is_idempotent_and_can_read_previous_version(
    open_table, numbers
):
    table = open_table(partitioned=False)
    for version in range(3):
        table.replace(numbers(version), version)
    reopened = open_table(partitioned=False)
    reopened.replace(numbers(99), 2)
    assert (ids(reopened.read(before=2)), ids(reopened.read())) == ([1], [2])
    with pytest.raises(StorageError, match="past 1"):
        reopened.replace(numbers(99), 1)
    reopened.replace(numbers())
    assert ids(reopened.read()) == []


@pytest.mark.parametrize("partitioned", [True, False])
def test_repeated_appends_trigger_compaction(
    open_table, numbers, tmp_path, partitioned
):
    table = open_table(partitioned, compact_after=2)
    for n in range(6):
        table.append(numbers(n, 10 + n))
    assert ids(open_table(partitioned).read()) == [*range(6), *range(10, 16)]
    assert len(list((tmp_path / "table").iterdir())) == 2


def test_keyed_table_merges_upserts_and_compacts_only_high_churn_partitions(
    spark, tmp_path
):
    def open_keyed_table() -> KeyedTable:
        partition_expr = (F.col("id") >= 0).cast("int")
        return KeyedTable(
            Location(spark, str(tmp_path)),
            "id long, value long",
            ["id"],
            partition_expr,
        )

    open_keyed_table().append(spark.range(-2, 50_000).withColumn("value", F.lit(0)))
    for value in (1, 2, 3):
        open_keyed_table().append(
            make_df(spark, "id long, value long", [(-1, value), (7, value)])
        )
    table = open_keyed_table()
    assert table.read().count() == 50_002
    assert sorted(table.read().filter("value > 0").collect()) == [(-1, 3), (7, 3)]
    assert sorted(table.read(before=3).filter("value > 0").collect()) == [
        (-1, 2),
        (7, 2),
    ]
    assert {path.name for path in tmp_path.rglob("*-compacted")} == {"part=0-compacted"}
    # Only the upserted rows are shuffled.
    assert explain_plan(table.read()).count("hashpartitioning") == 1


def test_cleanup_removes_only_folders_from_current_run(open_table, numbers, tmp_path):
    open_table().replace(numbers(1))
    reopened = open_table()
    for n in range(2, 6):
        reopened.replace(numbers(n))
    retained_versions = sorted(
        int(path.name[:10]) for path in (tmp_path / "table").iterdir()
    )
    assert retained_versions == [0, 3, 4]
    assert reopened.superseded_folders() == [
        str(tmp_path / "table/0000000000-replace/part=0")
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark, numbers):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.materialized(numbers(1), "example") as materialized_df:
        assert (
            ids(materialized_df) == [1]
            and len(list(checkpoint_dir.glob("example-*"))) == 1
        )
    assert list(checkpoint_dir.glob("example-*")) == []


def test_shuffle_partitions_scale_with_input_size_unless_already_set(
    spark, odd_folder, monkeypatch
):
    assert Location(spark, odd_folder).size() > 0
    monkeypatch.setattr(Location, "size", lambda location: 2**40)
    session = spark.newSession()
    tune_shuffle_partitions(session, odd_folder)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, odd_folder)
    assert session.conf.get("spark.sql.shuffle.partitions") == "16384"


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
