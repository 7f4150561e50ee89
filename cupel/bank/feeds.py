"""Definitions of the bank's four text feeds and their raw-to-silver cleansing rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.bank import standards
from cupel.functions import snake_name
from cupel.plans.chain import RuleChain, build_rule_entries
from cupel.plans.config import Settings

Rule = tuple[str, Settings]


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet export."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's Parquet export without transforming it."""
    return spark.read.parquet(get_table_path(data_dir, table))


def build_rule_chain(*rules: Rule) -> RuleChain:
    """Build a chain that applies ``rules`` in the given order."""
    return RuleChain.from_config(build_rule_entries(*rules))


def descending(column_names: Sequence[str]) -> list[Settings]:
    """Build a descending sort order on ``column_names``, so that deduplication keeps the highest values."""
    return [{"name": name, "descending": True} for name in column_names]


def capped(**bounds: tuple[float, float]) -> Rule:
    """Build a rule that clamps each named column to its ``(min, max)`` bounds."""
    column_specs = [
        {"name": name, "min": lower, "max": upper}
        for name, (lower, upper) in bounds.items()
    ]
    return "outlier_capping", {"columns": column_specs}


def filled(**values: object) -> Rule:
    """Build a rule that fills nulls in each named column with the given value."""
    return "fill_missing", {
        "columns": [{"name": name, "value": value} for name, value in values.items()]
    }


@dataclass(frozen=True)
class Feed:
    """A source feed of string ``columns``, the first of which is the primary key.

    ``tidy`` rules clean those columns in place and ``derive`` rules add typed columns. Deduplication
    runs between the two, so derived columns are not shuffled and only retained rows are parsed.
    The first row in sort order is kept for each key, which makes deduplication deterministic.
    """

    name: str
    columns: Sequence[str]
    surrogate_key: str
    parent_key: str | None
    tidy: Sequence[Rule]
    derive: Sequence[Rule]

    @property
    def table(self) -> str:
        """The name of the feed's raw table."""
        return f"raw_{self.name}"

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        """The required key columns. Rows missing any of them are dropped."""
        return [self.key, self.parent_key] if self.parent_key else [self.key]

    @property
    def as_landed(self) -> Rule:
        """The rule that converts empty strings to null, so that a Parquet export matches the CSV export."""
        return "empty_to_null", {"columns": self.columns}

    @property
    def drop_incomplete(self) -> Rule:
        """The rule that drops rows missing a required key. When applied first, it is pushed down to the Parquet scan."""
        return "null_handling", {"drop_if_empty": self.required}

    @property
    def value_rules(self) -> list[Rule]:
        """The rules that clean raw values without dropping rows."""
        return [self.as_landed, *self.tidy, *self.derive]

    def rules(
        self, key_method: str = "uuid", latest_by: Sequence[str] = ()
    ) -> list[Rule]:
        """Return all rules from bronze or a Parquet export to silver, keeping the highest ``latest_by`` per key."""
        sort_order = [*descending(latest_by), *self.columns[1:]]
        return [
            self.drop_incomplete,
            self.as_landed,
            *self.tidy,
            ("duplicate_handling", {"unique_keys": [self.key], "order_by": sort_order}),
            *self.derive,
            (
                "surrogate_key",
                {
                    "column": self.surrogate_key,
                    "method": key_method,
                    "keys": [self.key],
                },
            ),
        ]

    def silver_name(self, name: str) -> str:
        """Return the silver column name for the bronze column ``name``."""
        return snake_name(name) if _SNAKE_CASE_RULE in self.derive else name

    def landed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows, converting empty strings to null."""
        return build_rule_chain(self.as_landed)(read_table(spark, data_dir, self.table))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Clean the values of the landed rows in ``df`` without dropping any rows."""
        return build_rule_chain(*self.tidy, *self.derive)(df)

    def complete(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the landed rows that have all required keys."""
        return build_rule_chain(self.drop_incomplete, self.as_landed)(
            read_table(spark, data_dir, self.table)
        )

    def refine(self, df: DataFrame) -> DataFrame:
        """Clean and deduplicate the raw rows in ``df``, returning one row per key."""
        return build_rule_chain(*self.rules())(df)

    def silver(
        self, spark: SparkSession, data_dir: str, database: str | None = None
    ) -> DataFrame:
        """Read the daily load's silver table from ``database`` if given, or compute the same rows from the export."""
        if database:
            return spark.table(f"{database}.{self.name}")
        return self.refine(read_table(spark, data_dir, self.table))


_SNAKE_CASE_RULE = "standardize_column_case", {"format": "snake_case"}


def _build_numeric_rules(**numeric_columns: tuple[str, str]) -> list[Rule]:
    """For each ``name=(pattern, type)``, build rules that strip ``name_raw`` to ``name_clean`` and parse it as ``name``."""
    strip_specs, parse_specs = [], []
    for name, (strip_pattern, type_name) in numeric_columns.items():
        strip_specs.append(
            {
                "name": f"{name}_raw",
                "out": f"{name}_clean",
                "pattern_remove": strip_pattern,
            }
        )
        parse_specs.append(
            {"name": f"{name}_clean", "out": name, "cast_type": type_name}
        )
    return [
        ("regex_clean", {"number_columns": strip_specs}),
        ("parse_numeric", {"columns": parse_specs}),
    ]


def _build_date_rule(name: str, formats: Sequence[str]) -> Rule:
    return "parse_date", {
        "columns": [{"name": f"{name}_raw", "out": name, "formats": formats}]
    }


def _code(name: str, mapping: Settings) -> Rule:
    return "normalize_status", {
        "columns": [{"name": f"{name}_raw", "out": name, "mapping": mapping}]
    }


CUSTOMERS = Feed(
    name="customers",
    columns=[
        "customer_id",
        "first_name",
        "last_name",
        "email_raw",
        "phone_raw",
        "birth_date_raw",
        "created_at_raw",
    ],
    surrogate_key="customer_sk",
    parent_key=None,
    tidy=[("trim_strings", {"columns": ["first_name", "last_name", "email_raw"]})],
    derive=[
        (
            "regex_clean",
            {
                "email_columns": [
                    {"name": "email_raw", "out": "email", "lowercase": True}
                ]
            },
        ),
        _SNAKE_CASE_RULE,
    ],
)

ACCOUNTS = Feed(
    name="accounts",
    columns=[
        "account_id",
        "customer_id",
        "balance_raw",
        "currency_raw",
        "opened_date_raw",
        "status_raw",
    ],
    surrogate_key="account_sk",
    parent_key="customer_id",
    tidy=[
        (
            "trim_strings",
            {
                "columns": [
                    "balance_raw",
                    "currency_raw",
                    "opened_date_raw",
                    "status_raw",
                ]
            },
        )
    ],
    derive=[
        *_build_numeric_rules(balance=(standards.BALANCE_STRIP_PATTERN, "double")),
        capped(balance=standards.BALANCE_RANGE),
        _build_date_rule("opened_date", standards.OPENED_DATE_FORMATS),
        _code("status", standards.ACCOUNT_STATUSES),
        _code("currency", standards.CURRENCIES),
        filled(currency=standards.UNKNOWN_CURRENCY),
        _SNAKE_CASE_RULE,
    ],
)

TRANSACTIONS = Feed(
    name="transactions",
    columns=[
        "txn_id",
        "account_id",
        "txn_timestamp_raw",
        "amount_raw",
        "txn_type_raw",
        "channel_raw",
    ],
    surrogate_key="txn_sk",
    parent_key="account_id",
    tidy=[
        (
            "trim_strings",
            {
                "columns": [
                    "txn_timestamp_raw",
                    "amount_raw",
                    "txn_type_raw",
                    "channel_raw",
                ]
            },
        )
    ],
    derive=[
        *_build_numeric_rules(amount=(standards.AMOUNT_STRIP_PATTERN, "double")),
        _build_date_rule("txn_timestamp", standards.POSTING_TIME_FORMATS),
        _code("txn_type", standards.POSTING_TYPES),
    ],
)

MARKETING_CALLS = Feed(
    name="marketing_calls",
    columns=[
        "call_id",
        "customer_id",
        "age_raw",
        "job_raw",
        "marital_raw",
        "education_raw",
        "balance_raw",
        "day_raw",
        "subscribed_raw",
    ],
    surrogate_key="call_sk",
    parent_key="customer_id",
    tidy=[
        (
            "trim_strings",
            {
                "columns": [
                    "age_raw",
                    "job_raw",
                    "marital_raw",
                    "education_raw",
                    "balance_raw",
                ]
            },
        ),
        filled(job_raw=standards.UNKNOWN, marital_raw=standards.UNKNOWN),
        ("cast_columns", {"column_types": {"day_raw": "date"}}),
    ],
    derive=_build_numeric_rules(
        age=(standards.AGE_STRIP_PATTERN, "int"),
        balance=(standards.BALANCE_STRIP_PATTERN, "double"),
    ),
)

FEEDS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS, MARKETING_CALLS)

NEXT_TRANSACTIONS = "raw_transactions_next"
ACCOUNT_UPDATES = "raw_account_updates"
ACCOUNT_CHANGES = "raw_account_changes"
CARD_SETTLEMENTS = "card_settlements"
LOAN_APPLICATIONS = "loan_applications"
BRANCH_FILE_LINES = "branch_file_lines"
CODE_MAPPINGS = "code_mappings"

# Account updates are ordered by change time, with arrival order as the tiebreaker.
UPDATE_ORDER = ["changed_at", "record_id"]
KEEP_LATEST_UPDATE_RULE: Rule = "duplicate_handling", {
    "unique_keys": ["account_id"],
    "order_by": descending(UPDATE_ORDER),
}
# Deduplicate first so that only the latest update is parsed.
LATEST_UPDATE_RULES = [
    ACCOUNTS.drop_incomplete,
    KEEP_LATEST_UPDATE_RULE,
    *ACCOUNTS.value_rules,
]


def read_next_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next delivery of transactions, cleaned and deduplicated by key."""
    return TRANSACTIONS.refine(read_table(spark, data_dir, NEXT_TRANSACTIONS))


def split_by_delivery(df: DataFrame) -> dict[int, DataFrame]:
    """Split ``df`` into one DataFrame per ``delivery_no``, in ascending order."""
    delivery_numbers = sorted(
        number for (number,) in df.select("delivery_no").distinct().collect()
    )
    return {
        number: df.filter(col("delivery_no") == number) for number in delivery_numbers
    }


def read_account_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all updates that have an account ID and a customer ID, cleaned with the account value rules."""
    return build_rule_chain(ACCOUNTS.drop_incomplete, *ACCOUNTS.value_rules)(
        read_table(spark, data_dir, ACCOUNT_UPDATES)
    )


def settlements(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the ID and ``columns`` of each distinct card settlement. Rows that share an ID are exact duplicates."""
    return (
        read_table(spark, data_dir, CARD_SETTLEMENTS)
        .select("settlement_id", *columns)
        .distinct()
    )


def read_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw columns covered by the code dictionary into ``row_id``, ``code_set`` and ``text``."""

    def unpivot_codes(feed: Feed, *code_sets: str) -> DataFrame:
        columns = [col(f"{code_set}_raw").alias(code_set) for code_set in code_sets]
        df = read_table(spark, data_dir, feed.table)
        return df.unpivot(col(feed.key).alias("row_id"), columns, "code_set", "text")

    return unpivot_codes(TRANSACTIONS, "channel").union(
        unpivot_codes(MARKETING_CALLS, "marital", "education")
    )
