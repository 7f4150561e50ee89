"""Tests for bronze and silver assets, end-to-end pipelines, and the CLI."""

import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import unix_seconds

from cupel import (
    AssetError,
    Batch,
    BronzeAsset,
    ConfigError,
    SchemaMismatchError,
    SilverAsset,
    cli,
    load_config,
    measure_outputs,
    read_stages,
    run_pipeline,
)
from cupel.plans import erasure
from cupel.plans.chain import build_rule_entries
from cupel.plans.erasure import erase
from tests.support import make_df, rows_of, write_files

AUDIT_COLUMN_SETTINGS = {
    "add_ingest_ts": True,
    "add_batch_id": True,
    "add_source_file": True,
}


@pytest.fixture
def landing(tmp_path):
    return write_files(
        tmp_path / "landing",
        {"a.csv": ["Customer ID,Amount ($)", "007,1.5", "007,$2", ",3"]},
    )


@pytest.fixture
def config(landing, workspace):
    """Configure two datasets from the same files, using append mode so that a rerun asset produces duplicates."""
    bronze, silver = [], []
    for name in ("first", "second"):
        common = {"name": name, "write_mode": "append"}
        bronze_path = workspace.path(name)
        normalization = {"normalize_column_names": "snake_case"}
        rules = [
            {
                "order": 1,
                "null_handling": {"enabled": True, "drop_if_null": ["customer_id"]},
            }
        ]
        bronze.append(
            common
            | {
                "source_path": landing,
                "target_path": bronze_path,
                "transformations": normalization,
            }
        )
        silver.append(
            common
            | {
                "source_path": bronze_path,
                "target_table": workspace.table(name),
                "transformations": rules,
            }
        )
    silver[0]["id_column"] = "customer_id"
    return {
        "execution": {"order": ["bronze", "silver"]},
        "assets": {"silver": silver, "bronze": bronze},
    }


def test_bronze_casts_by_source_name_then_renames_and_adds_audit_columns(
    spark, landing, workspace
):
    transformations = {
        "column_types": {
            "Customer ID": "string",
            "Amount ($)": "double",
            "customer_id": "int",
        },
        "normalize_column_names": "snake_case",
        "metadata": AUDIT_COLUMN_SETTINGS,
    }
    asset = BronzeAsset.from_settings(
        landing, workspace.root, transformations=transformations
    )
    assert asset.output(spark) is None
    ingest_ts = datetime(2024, 3, 5, 12, tzinfo=UTC)
    asset.run(spark, Batch("0123abcd", ingest_ts))
    df = asset.output(spark)
    assert df.columns == [
        "customer_id",
        "amount",
        "_ingest_ts",
        "_batch_id",
        "_source_file",
    ]
    assert rows_of(df.select("customer_id", "amount")) == [
        (None, 3.0),
        ("007", None),
        ("007", 1.5),
    ]
    audit_df = df.select(
        unix_seconds("_ingest_ts"), "_batch_id", "_source_file"
    ).distinct()
    assert rows_of(audit_df) == [
        (ingest_ts.timestamp(), "0123abcd", f"file:{landing}/a.csv")
    ]


def test_batch_ids_are_unique():
    assert re.fullmatch("[0-9a-f]{8}", Batch().id)
    assert Batch().id != Batch().id


@pytest.mark.parametrize(
    ("mode", "kept"),
    [("overwrite", "2"), ("append", "12"), ("ignore", "1"), ("error", "1")],
)
def test_bronze_and_silver_write_modes(spark, landing, workspace, mode, kept):
    settings = {
        "write_mode": mode,
        "transformations": {"metadata": AUDIT_COLUMN_SETTINGS},
    }
    bronze = BronzeAsset.from_settings(landing, workspace.path("b"), **settings)
    silver = SilverAsset("unused", workspace.table("s"), write_mode=mode)
    loaders = [
        (bronze, lambda batch_id: bronze.run(spark, Batch(batch_id))),
        (
            silver,
            lambda batch_id: silver.load(
                make_df(spark, [(batch_id,)], "_batch_id string")
            ),
        ),
    ]
    for asset, load in loaders:
        load("1")
        if mode == "error":
            with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
                load("2")
        else:
            load("2")
        assert {row._batch_id for row in asset.output(spark).collect()} == set(kept)


@pytest.mark.parametrize("mode", ["append", "ignore"])
def test_new_table_does_not_overwrite_existing_files_at_target_path(
    spark, workspace, mode
):
    target_path = workspace.path("forgotten")
    spark.range(3).write.parquet(target_path)
    with pytest.raises(AnalysisException, match="non-empty directory"):
        SilverAsset(
            "unused", workspace.table("t"), write_mode=mode, target_path=target_path
        ).load(spark.range(1))
    assert spark.read.parquet(target_path).count() == 3


def test_overwrite_replaces_schema_and_casts_day_raw_to_date(spark, workspace):
    asset = SilverAsset("unused", workspace.table("t"))
    asset.load(make_df(spark, [(1,)], "old int"))
    asset.load(make_df(spark, [("2024-3-5",), ("soon",)], "day_raw string"))
    assert rows_of(asset.output(spark)) == [(None,), (date(2024, 3, 5),)]


def test_declared_schema_rejects_drift_before_writing(spark, workspace):
    asset = SilverAsset(
        "unused", workspace.table("t"), schema={"id": "long", "n": "int"}
    )
    asset.load(make_df(spark, [(1, 1)], "id bigint, n int"))
    with pytest.raises(SchemaMismatchError) as exc_info:
        asset.load(make_df(spark, [(1.5, "x")], "n double, note string"))
    assert [problem[:2] for problem in exc_info.value.problems] == [
        ("id", "missing"),
        ("n", "wrong_type"),
        ("note", "unexpected"),
    ]
    assert rows_of(asset.output(spark)) == [(1, 1)]


def test_failed_run_keeps_completed_writes_and_resumes_without_duplicates(
    spark, workspace, config
):
    rules = config["assets"]["silver"][1]["transformations"]
    journal_path = workspace.path("journal")
    rules.append({"order": 0, "schema_validation": {"required_columns": ["branch"]}})
    with pytest.raises(AssetError, match="silver asset second failed: .* branch"):
        run_pipeline(spark, config, journal_path)
    completed = [
        ("bronze", "first", 1, True, 3, None),
        ("bronze", "second", 2, True, 3, None),
        ("silver", "first", 3, True, 2, 1),
    ]
    assert rows_of(measure_outputs(spark, config)) == [
        *completed,
        ("silver", "second", 4, False, None, None),
    ]

    rules.pop()
    assert [stage.position for stage in run_pipeline(spark, config, journal_path)] == [
        4
    ]
    assert rows_of(measure_outputs(spark, config)) == [
        *completed,
        ("silver", "second", 4, True, 2, None),
    ]
    assert run_pipeline(spark, config, journal_path) == []

    config["assets"]["bronze"][1]["options"] = {"infer_schema": False}
    with pytest.raises(ConfigError, match="bronze asset second was already appended"):
        run_pipeline(spark, config, journal_path)


def test_all_asset_configs_are_validated_before_any_asset_runs(spark, config):
    config["assets"]["silver"][-1]["write_mode"] = "upsert"
    with pytest.raises(ConfigError, match="silver asset second: write_mode"):
        run_pipeline(spark, config)
    config["assets"]["silver"].pop()
    assert [row.is_written for row in measure_outputs(spark, config).collect()] == [
        False
    ] * 3


def make_single_rule_config(**rules):
    return {"transformations": [{"order": 1, **rules}]}


@pytest.mark.parametrize(
    ("layer", "typo", "complaint"),
    [
        ("bronze", {"writemode": "append"}, "'writemode'; did you mean write_mode"),
        (
            "bronze",
            {"transformations": {"metadata": {"add_batchid": True}}},
            "did you mean add_batch_id",
        ),
        (
            "bronze",
            {"transformations": {"column_types": {"a": "array<strng>"}}},
            "is not a type",
        ),
        (
            "silver",
            make_single_rule_config(
                duplicate_handling={"enabled": True, "unique_key": ["a"]}
            ),
            "did you mean unique_keys",
        ),
        (
            "silver",
            make_single_rule_config(flatten_json={"enabled": True}, trim_string={}),
            "did you mean trim_strings",
        ),
        (
            "silver",
            make_single_rule_config(trim_strings={"enable": True}),
            "did you mean enabled",
        ),
        (
            "silver",
            make_single_rule_config(trim_strings={"enabled": "false"}),
            "must be true or false",
        ),
        (
            "silver",
            make_single_rule_config(
                parse_numeric={
                    "enabled": True,
                    "columns": [{"name": "a", "out": "a", "cast_type": "dubble"}],
                }
            ),
            "'dubble' is not a type",
        ),
    ],
)
def test_config_typo_is_rejected_before_writing(
    spark, workspace, config, layer, typo, complaint
):
    config["assets"][layer][-1] |= typo
    with pytest.raises(ConfigError, match=complaint):
        run_pipeline(spark, config)
    assert not Path(workspace.path("first")).exists()


def test_config_accepts_descriptive_keys_and_documented_settings(config):
    config["description"] = "Two copies of one export."
    config["assets"]["bronze"][0] |= {
        "asset_type": "export",
        "file_format": "csv",
        "options": {"header": True, "infer_schema": False},
        "transformations": {
            "column_types": {"a": "DECIMAL(9, 2)", "b": "map<string, int>"},
            "metadata": AUDIT_COLUMN_SETTINGS,
        },
    }
    email_entry = {
        "name": "mail",
        "out": "mail",
        "trim": True,
        "lowercase": True,
        "comment": "not validated",
    }
    config["assets"]["silver"][0] |= {
        "asset_type": "table",
        "transformations": build_rule_entries(
            ("surrogate_key", {"column": "key", "method": "uuid"}),
            ("regex_clean", {"number_columns": [], "email_columns": [email_entry]}),
            ("duplicate_handling", {"unique_keys": ["mail"]}),
            ("trim_strings", {"columns": ["mail"]}),
            ("standardize_column_case", {"format": "snake_case"}),
        ),
    }
    assert len(read_stages(config)) == 4


def test_merge_write_mode_upserts_by_configured_keys(spark, config):
    merge_settings = {"keys": ["customer_id"], "sequence_by": ["amount"]}
    config["assets"]["silver"][0] |= {"write_mode": "merge", "merge": merge_settings}
    config["assets"] = {layer: assets[:1] for layer, assets in config["assets"].items()}
    run_pipeline(spark, config)
    _, silver = run_pipeline(spark, config)
    assert rows_of(silver.asset.output(spark)) == [(7, "1.5")]


def test_incremental_assets_load_only_new_files(spark, landing, workspace, config):
    config["assets"] = {layer: assets[:1] for layer, assets in config["assets"].items()}
    [bronze], [silver] = config["assets"]["bronze"], config["assets"]["silver"]
    bronze |= {
        "options": {"infer_schema": False},
        "incremental": {"progress_path": workspace.path("landed")},
    }
    silver |= {"incremental": {"progress_path": workspace.path("refined")}}
    with pytest.raises(
        ConfigError, match="silver asset first: incremental: .* insert_new or merge"
    ):
        run_pipeline(spark, config)

    silver |= {"write_mode": "merge", "merge": {"keys": ["customer_id"]}}
    run_pipeline(spark, config)
    write_files(Path(landing), {"b.csv": ["Customer ID,Amount ($)", "007,9", "008,1"]})
    bronze_df, silver_df = (
        stage.asset.output(spark) for stage in run_pipeline(spark, config)
    )
    assert bronze_df.count() == 5
    assert rows_of(silver_df) == [("007", "9"), ("008", "1")]


def test_erasure_resumes_after_failure_during_overwrite(
    spark, landing, workspace, config, monkeypatch
):
    write_files(Path(landing), {"b.csv": ["Customer ID,Amount ($)", "8,1"]})
    stages = run_pipeline(spark, config)
    original_rewrite = SilverAsset.rewrite

    def truncate_then_fail(asset, df):
        original_rewrite(asset, df.limit(0))
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(SilverAsset, "rewrite", truncate_then_fail)
        erase(
            config,
            workspace,
            lambda: {"customer_id": make_df(spark, [(7,), (7,), (None,)], "id int")},
        )
    report_df = erase(
        config, workspace, lambda: pytest.fail("the ids are settled already")
    )
    assert set(rows_of(report_df.select("layer", "rows_before", "rows_after"))) == {
        ("bronze", 4, 2),
        ("silver", 3, 1),
    }
    assert [rows_of(stage.asset.output(spark)) for stage in stages] == [
        [(None, "3"), (8, "1")]
    ] * 2 + [[(8, "1")]] * 2


def test_erasure_writes_retained_rows_once_and_resumes_after_failed_file_move(
    spark, landing, workspace, config, monkeypatch
):
    write_files(Path(landing), {"b.csv": ["Customer ID,Amount ($)", "8,1"]})
    for settings in (*config["assets"]["bronze"], *config["assets"]["silver"]):
        settings["compression"] = "zstd"
    config["assets"]["silver"][1]["target_path"] = workspace.path("a table")
    stages = run_pipeline(spark, config)
    original_move_parts = erasure.move_parts
    moved_files = set()

    def move_one_file_then_fail(_, source, destination):
        part_file = next(Path(source).glob("part-*"))
        moved_files.add(part_file.rename(Path(destination, part_file.name)).name)
        raise RuntimeError("stopped by the test")

    def record_and_move_parts(session, source, destination):
        moved_files.update(part_file.name for part_file in Path(source).glob("part-*"))
        original_move_parts(session, source, destination)

    monkeypatch.setattr(erasure, "move_parts", move_one_file_then_fail)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        erase(
            config, workspace, lambda: {"customer_id": make_df(spark, [(7,)], "id int")}
        )
    monkeypatch.setattr(erasure, "move_parts", record_and_move_parts)
    erase(config, workspace, lambda: pytest.fail("the ids are settled already"))
    output_dfs = [stage.asset.output(spark) for stage in stages]
    assert (
        list(map(rows_of, output_dfs))
        == [[(None, "3"), (8, "1")]] * 2 + [[(8, "1")]] * 2
    )
    data_files = {
        name
        for df in output_dfs
        for (name,) in df.select("_metadata.file_name").collect()
    }
    assert data_files <= moved_files and all(".zstd." in name for name in data_files)


@pytest.mark.parametrize(
    "layout", [{"partition_by": ["customer_id"]}, {"table_format": "orc"}]
)
def test_erasure_above_broadcast_limit_rewrites_partitioned_and_orc_tables(
    spark, workspace, config, monkeypatch, layout
):
    monkeypatch.setattr(erasure, "_MAX_BROADCAST_BYTES", 0)
    make_df(spark, [("a", 7), ("b", 8)], "note string, customer_id int").write.parquet(
        workspace.path("first")
    )
    config = {
        "execution": {"order": ["silver"]},
        "assets": {"silver": [config["assets"]["silver"][0] | layout]},
    }
    (stage,) = run_pipeline(spark, config)
    erase(config, workspace, lambda: {"customer_id": make_df(spark, [(7,)], "id int")})
    assert rows_of(stage.asset.output(spark)) == [("b", 8)]


def test_variables_are_substituted_in_paths_but_not_regex_patterns(tmp_path):
    path = tmp_path / "pipeline.json"
    path.write_text(
        json.dumps(
            {"assets": [{"source_path": "${lake}/raw", "pattern_remove": "${lake}$"}]}
        )
    )
    assert load_config(path, {"lake": "/l"}) == {
        "assets": [{"source_path": "/l/raw", "pattern_remove": "${lake}$"}]
    }
    with pytest.raises(ConfigError, match="has no value"):
        load_config(path)


def test_cli_runs_example_pipeline(spark, tmp_path, workspace, capsys):
    header = (
        "Account ID,Customer ID,balance_raw,currency_raw,opened_date_raw,status_raw"
    )
    write_files(
        tmp_path / "accounts",
        {"a.csv": [header, *["A1,007,(80.00),usd,05/03/2024, A"] * 2, "A2,,1,,,"]},
    )
    settlements_schema = "settlement_id bigint, merchant_name string, gross_amount double, fee decimal(12,2), day_raw string"
    make_df(
        spark,
        [(1, "Inn, Ltd.", 5.0, Decimal("0.25"), "2024-03-05")] * 2,
        settlements_schema,
    ).write.parquet(str(tmp_path / "settlements"))
    example_path = Path(__file__).parents[1] / "examples" / "accounts.yaml"
    variable_args = [
        f"--set=landing={tmp_path}",
        f"--set=lake={workspace.root}",
        f"--set=database={workspace.database()}",
    ]
    assert cli.main(["check", str(example_path), *variable_args]) == 0
    assert cli.main(["run", str(example_path), "--report", *variable_args]) == 0
    assert re.search(
        r"silver *\|settlements *\|4 *\|true *\|1 *\|1", capsys.readouterr().out
    )
    assert cli.main(["preview", str(example_path), *variable_args]) == 0
    assert re.search(r"null_handling *\|NULL *\|2", capsys.readouterr().out)
    accounts_df = spark.read.parquet(workspace.path("silver", "accounts"))
    assert rows_of(
        accounts_df.select("customer_id", "balance", "opened_on", "status")
    ) == [("007", Decimal("-80.00"), date(2024, 3, 5), "active")]
    assert rows_of(spark.table(workspace.table("settlements"))) == [
        (1, "inn ltd", 5.0, 0.25, date(2024, 3, 5))
    ]


def test_cli_exit_code_distinguishes_config_error_from_load_failure(
    tmp_path, config, capsys
):
    path = tmp_path / "pipeline.json"
    assert cli.main(["run", str(path)]) == cli.BAD_CONFIG
    config["assets"]["bronze"][0]["source_path"] += "/absent"
    path.write_text(json.dumps(config))
    assert cli.main(["run", str(path)]) == cli.LOAD_FAILED
    assert "bronze asset first failed" in capsys.readouterr().err


def test_cli_profiles_source_files(spark, landing, capsys):
    assert cli.main(["profile", landing]) == 0
    assert re.search(
        r"Amount \(\$\).*double.*\n.*Customer ID.*string", capsys.readouterr().out
    )
