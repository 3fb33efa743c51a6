"""Tests for input schemas, settings, scratch space and table storage."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from loadloom.session import apply_runtime_defaults
from loadloom.settings import Settings
from loadloom.sources.inputs import Inputs, SchemaError
from loadloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from loadloom.sources.stages import StageTracker
from loadloom.sources.table import Table
from tests.support import utc_time, collect_sorted_rows
from tests.world import write_tables


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, x int").coalesce(1)


def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path):
    path = Path(write_tables(tmp_path, {})) / "load_history.parquet"
    loads = pq.read_table(path).drop_columns("series")
    pq.write_table(
        loads.drop_columns("load_mw").append_column("load_mw", loads["load_id"]), path
    )
    with pytest.raises(
        SchemaError, match="series is missing.*load_mw is bigint, expected double"
    ):
        Inputs(spark, str(tmp_path))["load_history"]


def test_settings_are_loaded_from_input_directory(spark, tmp_path):
    assert (
        Inputs(spark, str(tmp_path)).settings
        == Settings.from_json(Settings().to_json())
        == Settings()
    )
    (tmp_path / "settings.json").write_text(
        '{"cutoff": "2020-01-01T01:00:00+01:00", "weather_measures": ["t"]}'
    )
    assert Inputs(spark, str(tmp_path)).settings == Settings(
        cutoff=utc_time("2020-01-01"), weather_measures=("t",)
    )


@pytest.mark.parametrize(
    "text", ['{"cutoff": "2020-01-01"}', '{"weather_measures": ["a b"]}']
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_json(text)


def test_runtime_defaults_preserve_user_config(spark, setting):
    setting("spark.sql.files.openCostInBytes", "123")
    assert (
        apply_runtime_defaults(spark).conf.get("spark.sql.files.openCostInBytes")
        == "123"
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    def get_first_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(spark.range(3)))
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_spark)


def test_append_replaces_matching_groups_and_overwrite_replaces_all_rows(
    spark, tmp_path
):
    table = Table(spark, tmp_path, key=["key"], grouped=True)
    table.overwrite(pairs(spark, ("a", 1), ("a", 2), ("b", 3), ("b", 3)))
    snapshot_df = table.read()
    table.append(pairs(spark, ("a", 5), ("d", 6)))
    table.append(pairs(spark, ("d", 7), ("d", 8)))
    current_df = Table(spark, tmp_path, key=["key"], grouped=True).read()
    assert collect_sorted_rows(current_df) == [
        ("a", 5),
        ("b", 3),
        ("b", 3),
        ("d", 7),
        ("d", 8),
    ]
    table.overwrite(pairs(spark, ("z", 9)))
    assert collect_sorted_rows(table.read()) == [("z", 9)]
    assert snapshot_df.count() == 4 and (table.runs(), table.batches()) == ([0, 1], [0])


def test_external_engine_reads_table_as_hive_partitioned_parquet(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    for batch_id, rows in {
        2: [("a", 1), ("b", 1), ("c", 1)],
        9: [("a", 2), ("b", 2)],
        10: [("a", 3)],
    }.items():
        table.append(pairs(spark, *rows), batch_id)
    duckdb_result = duckdb.sql(
        f"SELECT key, max_by(x, batch) FROM '{tmp_path}/run=0/*/*.parquet' GROUP BY 1 ORDER BY 1"
    )
    assert (
        duckdb_result.fetchall()
        == collect_sorted_rows(table.read())
        == [("a", 3), ("b", 2), ("c", 1)]
    )
    extra_files = {
        path.name
        for path in tmp_path.rglob("*")
        if path.is_file() and path.suffix not in (".parquet", ".crc")
    }
    assert extra_files == {"_SUCCESS"}


def test_single_batch_or_unkeyed_table_is_read_without_shuffle(spark, tmp_path):
    def has_no_exchange(table):
        return (
            "Exchange"
            not in table.read()._jdf.queryExecution().executedPlan().toString()
        )

    keyed = Table(spark, tmp_path, key=["key"])
    unkeyed = Table(spark, tmp_path)
    keyed.append(pairs(spark, ("a", 1)))
    assert has_no_exchange(keyed)
    keyed.append(pairs(spark, ("a", None)))
    assert has_no_exchange(unkeyed) and collect_sorted_rows(unkeyed.read()) == [
        ("a", None),
        ("a", 1),
    ]
    assert collect_sorted_rows(keyed.read(with_batch=True)) == [("a", None, 1)]


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    failing_df = pairs(spark, ("a", 2), ("b", 0)).withColumn(
        "x", (1 / col("x")).cast("int")
    )
    pairs(spark, ("a", 3)).write.parquet(f"{tmp_path}/_pending/abandoned/batch=0")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(failing_df)
    assert (
        collect_sorted_rows(table.read()) == [("a", 1)]
        and (tmp_path / "_pending/abandoned").exists()
    )


def test_append_is_idempotent_per_batch_id_and_rejects_stale_ids(spark, tmp_path):
    table = Table(spark, tmp_path, key=["key"])
    table.append(pairs(spark, ("a", 1)), 4)
    assert (
        collect_sorted_rows(table.append(pairs(spark, ("a", 2)), 4))
        == collect_sorted_rows(table.read())
        == [("a", 1)]
    )
    with pytest.raises(ValueError, match="already past"):
        table.append(pairs(spark, ("a", 3)), 2)


def test_reserved_partition_column_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="named batch"):
        Table(spark, tmp_path).overwrite(pairs(spark, ("a", 1)).toDF("key", "batch"))


def test_partitioned_table_round_trips_with_one_directory_per_value(spark, tmp_path):
    rows = [(None, 0), ("", 1), ("007", 2), ("a/b=%c", 3), ("é" * 300, 4)]
    table = Table(spark, tmp_path, split_by="key")
    assert collect_sorted_rows(table.overwrite(pairs(spark, *rows))) == rows
    assert len(list(tmp_path.glob("run=0/batch=0/key_folder=*"))) == len(rows)
    assert (
        collect_sorted_rows(table.overwrite(pairs(spark)))
        == collect_sorted_rows(Table(spark, tmp_path).read())
        == []
    )
    assert Table(spark, tmp_path).read().columns == ["key", "x"]


def test_stage_reruns_only_when_inputs_parameters_or_outputs_change(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    runs = []

    def run_copy():
        runs.append(source.read_text())
        target.write_text("".join(runs))

    def triggers_run(parameter) -> bool:
        previous_count = len(runs)
        StageTracker(spark, str(tmp_path)).run(
            "copy", run_copy, [str(source)], [str(target)], parameter
        )
        return len(runs) > previous_count

    source.write_text("a")
    assert [triggers_run(parameter) for parameter in (1, 1, 2, 1, 1)] == [
        True,
        False,
        True,
        True,
        False,
    ]
    for changed_path in (source, target):
        changed_path.write_text("bb")
        assert [triggers_run(1), triggers_run(1)] == [True, False]


def test_stage_reruns_when_nested_file_changes_with_same_size(spark, tmp_path):
    part_file = tmp_path / "loads/year=2021/part"
    runs = []
    part_file.parent.mkdir(parents=True)
    for load in ("100", "900"):
        part_file.write_text(load)
        os.utime(part_file, (0, int(load)))
        for _ in range(2):
            StageTracker(spark, str(tmp_path)).run(
                "read",
                lambda: runs.append(part_file.read_text()),
                [f"{tmp_path}/loads"],
                [],
            )
    assert runs == ["100", "900"]
