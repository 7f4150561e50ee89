"""Edge-case rows that are rare but allowed in the bank tables. All are synthetic, and many are malformed."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ROWS_PER_TABLE = 400

NOISE_VALUES = [
    None,
    None,
    "",
    "  ",
    "\t",
    '"',
    '""',
    'a,"b"',
    "\\",
    'x\\"',
    "#",
    "null",
]
NOISE_VALUES += ['"\0', "\u00a0", "😀", "\uffee", "Ж" * 3_000]
CUSTOMER_IDS = [
    *["0000000001"] * 8,
    "0000000002",
    "1",
    " 0000000001",
    *(f"c{number}" for number in range(30)),
]
ACCOUNT_IDS = [*["A0000000001"] * 20, "A0000000002", "a0000000002", "A2", "new"]
TXN_IDS = [*["copied"] * 60, "T000000000001", *(f"t{number}" for number in range(120))]
MONEY_STRINGS = [
    *[
        "12.50",
        " -0.00 ",
        "+-5",
        "5+5",
        "-",
        ".",
        "1.",
        "-.5",
        "1.2.3",
        "0.005",
        "1.005",
        "-2.675",
    ],
    *["007", "1e5", "-1.2E3"],
    *[
        "(80)",
        "80-",
        "1.234,56",
        "12,5 €",
        "Cr. 70",
        "−３",
        "999999999999.995",
        "1000000000000",
        "9" * 30,
    ],
]
TIMESTAMP_STRINGS = [
    *[
        "2024-03-05 00:00:00",
        " 2024-03-06 23:59:59 ",
        "03/04/2024 08:00:00",
        "04/13/2024 08:00:00",
        "2024-03-05",
    ],
    *[
        "2024-02-30 10:00:00",
        "2024-03-05 25:00:00",
        "2024-03-05 23:59:60",
        "2024-03-05T10:00:00Z",
        "2024-3-5",
        "2024",
    ],
    *[
        "9999-12-31 23:59:59",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "0000-00-00",
        "2024-11-05\t",
        "1900-01-01",
    ],
]
NAMES = [
    "Ann",
    " ann ",
    "Anne",
    "A.n-n",
    "Ánn",
    "Lee",
    "Le",
    "L  ee",
    "x" * 1_000,
    "x" * 999 + "y",
]
TIMESTAMPS = [None, datetime(2024, 3, 5), datetime(2024, 3, 4, 23, 59, 59, 999_999)]
TIMESTAMPS += [datetime(1, 1, 1), datetime(9999, 12, 31)]
TIMESTAMPS += [datetime(2024, month, 1, 12) for month in range(1, 13)]
DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    12.5,
    -60.0,
    0.5,
    2.0,
    1e300,
    5e-324,
]
COLLATERAL = {"kind": " House", "worth": math.nan, "liens": ["a", "a", None]}

ACCOUNT_VALUES = {
    "account_id": ACCOUNT_IDS,
    "customer_id": CUSTOMER_IDS,
    "balance_raw": MONEY_STRINGS,
    "currency_raw": ["usd", " Us Dollar", "EUR", "usd\t", "unknown"],
    "opened_date_raw": TIMESTAMP_STRINGS,
    "status_raw": ["a", " C ", "CLOSED", "closed", "Closed\u00a0"] * 3,
}
POSTING_VALUES = {
    "txn_id": TXN_IDS,
    "account_id": ACCOUNT_IDS,
    "txn_timestamp_raw": TIMESTAMP_STRINGS,
    "amount_raw": MONEY_STRINGS,
    "txn_type_raw": ["CR", " db", "Débit"],
    "channel_raw": [" POS ", "Card Terminal", "web"] * 4,
}
CHANGE_VALUES = {
    "delivery_no": [1, 5, 12],
    "changed_at": TIMESTAMPS[:4],
    "is_deleted": [None, False, True],
}
# Candidate values for each column. String columns also draw from NOISE_VALUES.
VALUES_BY_TABLE = {
    "raw_customers": {
        "customer_id": CUSTOMER_IDS,
        "first_name": NAMES * 3,
        "last_name": NAMES * 3,
        "email_raw": [
            *["none@bank.example"] * 30,
            "@",
            *(f" P{number}@Mail.Example" for number in range(200)),
        ],
        "phone_raw": ["123456", "123-4567", "１２３４５６７"],
        "birth_date_raw": ["1980-02-01", "01/02/1980 ", "02/13/1980", "01/01/1900"] * 3
        + TIMESTAMP_STRINGS,
        "created_at_raw": TIMESTAMP_STRINGS,
    },
    "raw_accounts": ACCOUNT_VALUES | {"account_id": ACCOUNT_IDS + TXN_IDS},
    "raw_transactions": POSTING_VALUES,
    "raw_transactions_next": POSTING_VALUES,
    "raw_marketing_calls": {
        "call_id": TXN_IDS,
        "customer_id": CUSTOMER_IDS,
        "age_raw": [
            "41",
            "41.0",
            "41.9",
            "40-49",
            "-4",
            "18",
            "100",
            "101",
            "2147483648",
            "9" * 50,
        ],
        "job_raw": [" Admin. ", "unknown"],
        "marital_raw": ["M", "single"],
        "education_raw": ["Tertiary"],
        "balance_raw": MONEY_STRINGS,
        "day_raw": TIMESTAMP_STRINGS,
        "subscribed_raw": [" YES ", "no", "call back", "yes\t"],
    },
    "raw_account_updates": ACCOUNT_VALUES
    | {"delivery_no": [-1, 2, 4], "changed_at": TIMESTAMPS},
    "raw_account_changes": ACCOUNT_VALUES
    | CHANGE_VALUES
    | {"account_id": ACCOUNT_IDS + TXN_IDS},
    "card_settlements": {
        "txn_id": TXN_IDS,
        "account_id": ACCOUNT_IDS,
        "merchant_name": NAMES,
        "category_code": [*["0400"] * 10, " 12\t", "+7", "1.0", "1e3", "2147483648"],
        "gross_amount": DOUBLES,
        "fx_rate": DOUBLES,
        "fee": [None, Decimal("0.00"), Decimal("-9999999999.99")],
        "settled_at": TIMESTAMPS,
        "day_raw": TIMESTAMP_STRINGS,
    },
    "loan_applications": {
        "customer_id": CUSTOMER_IDS,
        "submitted_at": TIMESTAMPS,
        "applicant": [
            None,
            {},
            {"full_name": "", "income": math.nan, "address": {"city": " "}},
        ],
        "tags": [None, [], [None], ["a", "a"]],
        "pledges": [
            None,
            [],
            [None],
            [{"liens": []}],
            [COLLATERAL, COLLATERAL, {"kind": "", "worth": -1.0}],
        ],
        "attrs": [None, {}, {"k": None}],
        "remarks": [" a \r\n\x0b\x0c b ", "É, ! é", "_"],
        "device_json": [
            "[]",
            '{"os": "a"} x',
            '{"os": 7, "locale": null, "screen": {"width": "1", "height": -2}}',
        ],
    },
    "branch_file_lines": {
        "file_name": [*["large.csv"] * 6, "b.csv", "c_1.csv"],
        "line_text": [
            *[
                "",
                "  ",
                ",",
                "x",
                ",,,,,,,,",
                '"",""',
                "#1,A1",
                "Slip No.,Account ID",
                '1,007, a ,"0,1",1e3,2024-3-5',
            ],
            *[
                r'+2,A1,"say \"x, y\"",,$12.00,2024,memo,more',
                " 3 ,A1,é😀,\\,NaN,2024-02-30,c:\\d",
            ],
            "1.5,,,,-.5,05/03/2024",
        ],
    },
    "code_mappings": {
        "code_set": ["channel", "marital"] * 8,
        "raw_value": ["POS", "m", " web"],
        "clean_value": ["X"],
    },
}
UNIQUE_ID_COLUMNS = {
    "record_id",
    "settlement_id",
    "application_id",
    "line_id",
    "entry_id",
}
HEADERS = {
    "large.csv": "Slip No.,Account ID",
    "b.csv": '"Memo, long",memo,MEMO,,Réf.',
    "c_1.csv": "x",
    "d.csv": "x",
}


def write_edge_case_tables(source: Path, target: Path) -> str:
    """Copy the bank tables from ``source`` to ``target``, adding edge-case rows."""
    rng = random.Random(0)
    for name, column_values in VALUES_BY_TABLE.items():
        table = pq.read_table(source / f"{name}.parquet")
        noise = [] if name == "branch_file_lines" else NOISE_VALUES
        rows = [
            _make_edge_case_row(table.schema, column_values, noise, row_id, rng)
            for row_id in range(ROWS_PER_TABLE)
        ]
        if name == "branch_file_lines":
            rows += [
                dict(zip(table.column_names, (-n, *header)))
                for n, header in enumerate(HEADERS.items(), start=1)
            ]
        elif table.column_names[0] not in UNIQUE_ID_COLUMNS - {"settlement_id"}:
            rows += rows[:20] + rows[:1] * 60
        rows += table.to_pylist()
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_tables(source: Path, target: Path) -> str:
    """Write empty tables to ``target`` with the schemas of the bank tables in ``source``."""
    for name in VALUES_BY_TABLE:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)


def _make_edge_case_row(
    schema: pa.Schema,
    column_values: Mapping[str, Sequence],
    noise: Sequence,
    row_id: int,
    rng: random.Random,
) -> dict[str, object]:
    def generate_value(field: pa.Field) -> object:
        if field.name in UNIQUE_ID_COLUMNS:
            return row_id
        is_noise = noise and pa.types.is_string(field.type) and rng.random() < 0.2
        return rng.choice(noise if is_noise else column_values[field.name])

    return {field.name: generate_value(field) for field in schema}
