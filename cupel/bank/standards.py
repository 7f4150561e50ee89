"""The bank's data standards, shared by the load jobs and their audits."""

# Date formats, in the order in which they are tried.
OPENED_DATE_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy",
]
POSTING_TIME_FORMATS = [
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
]
BIRTH_DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"]
SIGN_UP_FORMATS = [*POSTING_TIME_FORMATS, "yyyy-MM-dd"]
# The ledger is not supposed to send these formats, but they are unambiguous.
FALLBACK_POSTING_FORMATS = [
    "yyyy-MM-dd",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd HH:mm:ss.SSS",
]

# Mappings from the known variants of each code to its canonical value.
ACCOUNT_STATUSES = {
    "a": "Active",
    "active": "Active",
    "c": "Closed",
    "closed": "Closed",
}
CURRENCIES = {"usd": "USD", "us dollar": "USD", "us dollars": "USD", "dollar": "USD"}
POSTING_TYPES = {
    "cr": "credit",
    "crdt": "credit",
    "credit": "credit",
    "db": "debit",
    "debit": "debit",
}
COLLATERAL_CLASSES = {
    "house": "Property",
    "flat": "Property",
    "car": "Vehicle",
    "van": "Vehicle",
}
CHANNELS = {
    "pos": "Card",
    "card terminal": "Card",
    "web": "Online",
    "online": "Online",
    "net-banking": "Online",
    "mobile": "Mobile",
    "app": "Mobile",
    "atm": "Cash",
    "cash machine": "Cash",
    "branch": "Branch",
    "teller": "Branch",
    "guichet": "Branch",
}

# Characters to strip from each kind of numeric string before parsing.
BALANCE_STRIP_PATTERN = "[^0-9.-]"
AMOUNT_STRIP_PATTERN = "[^0-9.+-]"
AGE_STRIP_PATTERN = "[^0-9]"

# Plausible value ranges, as (min, max).
BALANCE_RANGE = (-50_000, 10_000_000)
SETTLED_AMOUNT_RANGE = (-50, 5_000)
FX_RATE_RANGE = (0.5, 2)
COLLATERAL_VALUE_RANGE = (0, 5_000_000)
AGE_RANGE = (18, 100)

# Placeholders for unknown values.
UNKNOWN_CURRENCY = "UNKNOWN"
UNKNOWN_LOCALE = "und"
UNKNOWN = "Unknown"
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

# The expected header of branch cash slip files, and the types of the non-string columns.
SLIP_HEADER = [
    "Slip No.",
    "Account ID",
    "tellerName",
    "Cash__Desk",
    "Amount ($)",
    "Value Date",
    "Memo",
]
SLIP_TYPES = {"Slip No.": "bigint", "Amount ($)": "double", "Value Date": "date"}

# Data quality checks that a silver table must pass to be published. Limits are percentages of its rows.
PUBLICATION_CHECKS = [
    {"dataset": "customers", "check": "lost_rows", "limit": 10},
    {"dataset": "customers", "check": "null_values", "column": "email", "limit": 5},
    {"dataset": "accounts", "check": "lost_rows", "limit": 10},
    {"dataset": "accounts", "check": "null_values", "column": "balance", "limit": 5},
    {
        "dataset": "accounts",
        "check": "orphans",
        "column": "customer_id",
        "parent": "customers",
        "limit": 5,
    },
    {"dataset": "transactions", "check": "lost_rows", "limit": 10},
    {"dataset": "transactions", "check": "null_values", "column": "amount", "limit": 5},
    {
        "dataset": "transactions",
        "check": "orphans",
        "column": "account_id",
        "parent": "accounts",
        "limit": 5,
    },
    {"dataset": "marketing_calls", "check": "lost_rows", "limit": 10},
    {"dataset": "marketing_calls", "check": "null_values", "column": "age", "limit": 5},
    {
        "dataset": "marketing_calls",
        "check": "orphans",
        "column": "customer_id",
        "parent": "customers",
        "limit": 5,
    },
]

# IDs and surrogate keys make up most of the stored data, and Spark's default codec compresses them poorly.
COMPRESSION = "zstd"
