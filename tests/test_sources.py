"""Tests for file sources and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from cupel import ConfigError, FileSource
from cupel.sources.lines import read_by_header
from cupel.sources.workspace import (
    CHECKPOINT_DIR_CONF,
    checkpoint,
    materialize,
    get_checkpoint_dir,
)
from tests.support import make_df, rows_of, write_files


def test_schema_is_inferred_from_all_files_except_declared_string_columns(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {
            "a.csv": ["code,n,day", "007,1,2024-03-05"],
            "b.csv": ["code,n,day", "+15550100,2.5,"],
        },
    )
    df = FileSource(str(tmp_path)).read(spark, as_text=["code"])
    assert df.dtypes == [("code", "string"), ("n", "double"), ("day", "date")]
    assert rows_of(df) == [("+15550100", 2.5, None), ("007", 1.0, date(2024, 3, 5))]


def test_declared_columns_are_mapped_by_position(spark, tmp_path):
    write_files(tmp_path, {"a.csv": ["x,y", "", "1", '" 2,2",3,4']})
    df = FileSource(
        str(tmp_path), header=False, infer_schema=False, columns=["a", "b"]
    ).read(spark)
    assert df.columns == ["a", "b"]
    assert rows_of(df) == [(" 2,2", "3"), ("1", None), ("x", "y")]


def test_unknown_file_format_is_rejected():
    with pytest.raises(ConfigError, match="file_format"):
        FileSource("anywhere", "xlsx")


def test_read_by_header_maps_columns_per_file(spark):
    files = {
        "a": ["Slip No.,Amount ($)", "1,10", " "],
        "b": ["amount,note,SLIP NO", '20,"x,y",2,extra'],
        "c": ["slip_no", "3"],
    }
    lines = [
        (name, line_id, text)
        for name, file_lines in files.items()
        for line_id, text in enumerate(file_lines)
    ]
    lines_df = make_df(spark, lines, "file_name string, line_id int, line_text string")
    df = read_by_header(lines_df, ["Slip No.", "Amount"])
    assert rows_of(df) == [
        ("a", 1, "1", "10", []),
        ("b", 1, "2", "20", ["x,y", "extra"]),
        ("c", 1, "3", None, []),
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(cluster_session)
