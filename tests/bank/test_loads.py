"""End-to-end tests of the tables and files that the bank loads write."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel import KeyedTable
from cupel.bank import cli
from cupel.bank.audits.files import csv_file_manifest
from cupel.bank.catalog import get_all_jobs
from cupel.bank.feeds import ACCOUNTS, FEEDS
from cupel.bank.loads import streams
from cupel.bank.loads.quarantine import transactions_quarantine
from cupel.bank.loads.tables import transactions_attach_keys
from cupel.cli import BAD_CONFIG
from cupel.quality.quarantine import QuarantineSink
from cupel.sources.workspace import Workspace
from tests.support import UUID_PATTERN, add_parquet_file, rows_of, write_files

# Synthetic test data.
EXPORTS = {
    "customers": [
        '001,"  Ana ",Silva," Ana@Example.COM ",+15550100,1990-04-12,',
        *['002,"Bo ""B"""," Lee\\",,05550101,,'] * 2,
        ",No,Key,,,,",
    ],
    "accounts": [
        'A1,001," $1,234.50 ",usd,2024-03-05," A "',
        'A2,001,"-75,000"," US Dollar ",05/03/2024 10:15:00,CLOSED',
        'A3,002,"20,000,000",EUR,2024-03-05 23:59:59,Dormant',
        "A4,002,N/A,,31/02/2024,",
        *['A5,003,(100),"  ",05/03/2024,c'] * 2,
        "A6,,10,usd,2024-01-01,a",
    ],
    "transactions": [
        'T1,A1,2024-03-05 10:15:00,+250.00,CR," web "',
        'T2,A1,03/04/2024 08:00:00,"-$1,000.25",db,atm',
        "T3,A2,12/25/2024 01:02:03,Rs. 500,crdt,pos",
        *["T4,A2,2024-03-05,100-,Refund,"] * 2,
        "T5,,2024-03-05 10:15:00,1,cr,web",
    ],
    "marketing_calls": [
        'M1,001,35 yrs," admin. ",married,tertiary,"$2,143",2024-3-5,yes',
        "M2,002,-4,,,primary,-20.5,05/03/2024,",
        'M3,003,41.0,"  ",single,,unknown,,no',
        ",,,,,,,,",
    ],
}
MARCH_5 = date(2024, 3, 5)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a workspace populated from ``EXPORTS`` by the daily run."""
    landing = tmp_path_factory.mktemp("landing")
    workspace = Workspace.create(spark, "daily")
    for feed in FEEDS:
        write_files(
            landing / feed.name,
            {"export.csv": [",".join(feed.columns), *EXPORTS[feed.name]]},
        )
    assert (
        cli.main(
            [
                "daily",
                "--landing",
                str(landing),
                "--workspace",
                workspace.name,
                workspace.root,
            ]
        )
        == 0
    )
    return workspace


def test_daily_run_loads_bronze_and_silver(spark, loaded):
    def read_silver(name, *columns):
        return rows_of(spark.table(loaded.table(name)).select(*columns))

    assert read_silver(
        "customers", "customer_id", "first_name", "last_name", "email", "phone_raw"
    ) == [
        ("001", "Ana", "Silva", "ana@example.com", "+15550100"),
        ("002", 'Bo "B"', "Lee\\", None, "05550101"),
    ]
    assert read_silver(
        "accounts", "account_id", "balance", "opened_date", "status", "currency"
    ) == [
        ("A1", 1234.5, MARCH_5, "Active", "USD"),
        ("A2", -50_000, MARCH_5, "Closed", "USD"),
        ("A3", 10_000_000, MARCH_5, "dormant", "eur"),
        ("A4", None, None, None, "UNKNOWN"),
        ("A5", 100, MARCH_5, "Closed", ""),
    ]
    assert read_silver(
        "transactions", "txn_id", "txn_timestamp", "amount", "txn_type"
    ) == [
        ("T1", MARCH_5, 250, "credit"),
        ("T2", date(2024, 4, 3), -1000.25, "debit"),
        ("T3", date(2024, 12, 25), 0.5, "credit"),
        ("T4", None, None, "refund"),
    ]
    assert read_silver(
        "marketing_calls",
        "call_id",
        "age",
        "job_raw",
        "marital_raw",
        "balance",
        "day_raw",
    ) == [
        ("M1", 35, "admin.", "married", 2143, MARCH_5),
        ("M2", 4, "Unknown", "Unknown", -20.5, None),
        ("M3", 410, "", "single", None, None),
    ]
    for feed, batch_column in zip(
        FEEDS, ["batch_id", "batch_id", "_batch_id", "_batch_id"]
    ):
        bronze_rows = spark.read.parquet(loaded.path("bronze", feed.name)).collect()
        assert len(bronze_rows) == len(EXPORTS[feed.name])
        has_key = col(feed.surrogate_key).rlike(UUID_PATTERN)
        assert set(read_silver(feed.name, batch_column, has_key)) == {
            (bronze_rows[0]._batch_id, True)
        }


def test_report_can_read_silver_tables_instead_of_exports(spark, loaded, workspace):
    command = [
        "job",
        "customer_overview",
        "--data",
        "unused",
        "--silver",
        loaded.name,
        "--output",
        workspace.root,
    ]
    assert cli.main(command) == 0
    assert rows_of(spark.read.parquet(workspace.root)) == [
        ("001", 2, 1, -48_765.5, 4, date(2024, 12, 25), 1, MARCH_5),
        ("002", 2, 0, None, 0, None, 1, None),
    ]


def test_incremental_daily_run_merges_only_new_files(spark, tmp_path, workspace):
    command = [
        "daily",
        "--incremental",
        "--landing",
        str(tmp_path),
        "--workspace",
        workspace.name,
        workspace.root,
    ]
    for feed in FEEDS:
        write_files(tmp_path / feed.name, {})
    header = ",".join(ACCOUNTS.columns)
    for name, lines in {
        "first.csv": EXPORTS["accounts"][:2],
        "second.csv": ["A2,001,5,,,", "A7,001,7,,,"],
    }.items():
        write_files(tmp_path / ACCOUNTS.name, {name: [header, *lines]})
        assert cli.main(command) == 0
    assert spark.read.parquet(workspace.path("bronze", ACCOUNTS.name)).count() == 4
    accounts_df = KeyedTable(workspace.table(ACCOUNTS.name), [ACCOUNTS.key]).read(spark)
    assert rows_of(accounts_df.select("account_id", "balance")) == [
        ("A1", 1234.5),
        ("A2", 5),
        ("A7", 7),
    ]


def test_slip_ingestion_maps_columns_by_position_and_skips_blank_lines(
    spark, tmp_path, workspace
):
    lines = [
        "SLIP NO,account",
        '1,007,"Lee, Bo",03,$5,2024-03-05,x,extra',
        " ",
        "\t",
        "2",
    ]
    source = write_files(tmp_path, {"a.csv": lines})
    assert cli.main(["slips", "--source", source, "--target", workspace.root]) == 0
    slips_df = spark.read.parquet(workspace.root).drop(
        "_ingest_ts", "_batch_id", "_source_file"
    )
    assert rows_of(slips_df) == [
        (1, "007", "Lee, Bo", "03", None, MARCH_5, "x"),
        (2, *[None] * 6),
    ]


def test_cli_job_writes_its_result(spark, usual_tables, workspace, capsys):
    assert cli.main(["jobs"]) == 0
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
    command = ["job", "rule_impact_audit", "--data", usual_tables]
    assert (
        cli.main([*command, "--workspace", workspace.name, workspace.root])
        == BAD_CONFIG
    )
    assert cli.main([*command, "--output", workspace.root]) == 0
    assert spark.read.parquet(workspace.root).count() == 10


def test_facts_reference_stored_surrogate_keys(spark, awkward_tables, workspace):
    facts = transactions_attach_keys(spark, awkward_tables, workspace).collect()
    for entity in ("account", "customer"):
        sk_by_id = dict(
            spark.table(workspace.table(f"{entity}s"))
            .select(f"{entity}_id", f"{entity}_sk")
            .collect()
        )
        assert len(set(sk_by_id.values())) == len(sk_by_id)
        assert all(
            fact[f"{entity}_sk"] == sk_by_id.get(fact[f"{entity}_id"]) for fact in facts
        )


def test_quarantine_preserves_raw_values_and_is_overwritten_on_rerun(
    spark, awkward_tables, workspace
):
    for _ in range(2):
        transactions_quarantine(spark, awkward_tables, workspace)
    raw_df = spark.read.parquet(f"{awkward_tables}/raw_transactions.parquet").replace(
        "", None
    )
    accepted_df = spark.table(workspace.table("accepted_transactions"))
    quarantined_df = spark.table(workspace.table("quarantined_transactions"))
    assert (
        accepted_df.filter("reasons IS NOT NULL")
        .union(quarantined_df.filter("reasons IS NULL"))
        .isEmpty()
    )
    assert rows_of(accepted_df.union(quarantined_df).select(raw_df.columns)) == rows_of(
        raw_df
    )


def test_manifest_quarantines_malformed_lines(spark, awkward_tables, workspace):
    manifest = csv_file_manifest(spark, awkward_tables, workspace).collect()
    counts_df = (
        spark.read.parquet(workspace.path("quarantine", "slips"))
        .groupBy("file_name")
        .agg(F.count("line_id"))
    )
    malformed_counts = {
        row.file_name: row.short_lines + row.long_lines for row in manifest
    }
    assert dict(counts_df.collect()) == {
        name: count for name, count in malformed_counts.items() if count
    }


@pytest.fixture
def catch_up(tmp_path, workspace):
    """Return a function that adds a source file and runs a stream via the CLI until all input is processed."""

    def run_stream(name, target, rows, schema, *extra_args):
        add_parquet_file(tmp_path, rows, schema)
        location_args = [
            "--source",
            str(tmp_path),
            "--target",
            target,
            "--progress",
            workspace.path("progress"),
        ]
        assert cli.main(["stream", name, *location_args, *extra_args]) == 0

    return run_stream


def test_stale_update_in_later_run_is_ignored(spark, workspace, catch_up):
    table = workspace.table("accounts")
    for record_id, month, balance in [(1, 6, "$5"), (2, 1, "9")]:
        update = (
            record_id,
            datetime(2024, month, 1),
            "A1",
            "001",
            balance,
            None,
            None,
            "c",
        )
        catch_up("upsert_accounts", table, [update], streams.UPDATE_SCHEMA)
    assert rows_of(KeyedTable(table, ["account_id"]).read(spark)) == [
        ("A1", "001", 5.0, None, "Closed", "UNKNOWN", datetime(2024, 6, 1), 1)
    ]


def test_postings_for_unknown_accounts_are_quarantined(
    spark, usual_tables, workspace, catch_up
):
    postings = [
        (*ids, None, "1", None, None)
        for ids in [("T1", "A0000000001"), ("T2", "?"), ("", "?")]
    ]
    sink = QuarantineSink(workspace.path("checked"))
    catch_up(
        "check_postings",
        sink.path,
        postings,
        streams.POSTING_SCHEMA,
        "--data",
        usual_tables,
    )
    routes_df = streams.read_checked_postings(spark, sink).select("txn_id", "route")
    assert rows_of(routes_df) == [
        (None, "missing_id"),
        ("T1", "accepted"),
        ("T2", "unknown_account"),
    ]
