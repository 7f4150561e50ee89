"""Customer entity resolution: duplicate candidates, identity clusters, golden records and match probabilities."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, nullif, trim, when

from cupel.bank.catalog import job
from cupel.bank.cleansing.values import standardize_contacts
from cupel.bank.feeds import CUSTOMERS
from cupel.bank.standards import PLACEHOLDER_BIRTH_DATE
from cupel.functions import empty_to_null
from cupel.matching.candidates import BlockingRule, generate_candidate_pairs
from cupel.matching.identifiers import cluster_by_identifiers
from cupel.matching.linkage import ComparisonField, link_records
from cupel.matching.near_names import find_similar_name_pairs
from cupel.matching.survivorship import latest_non_null
from cupel.operators.skew import salted_left_join
from cupel.sources.tables import save_table
from cupel.sources.workspace import Workspace, scratch_space

CONTACT_COLUMNS = ["email", "phone"]
# An email or phone number shared by more customer IDs than this is treated as a placeholder.
MAX_CUSTOMERS_PER_CONTACT = 20
MIN_PHONE_DIGITS = 7
COMPARED_FIELDS = [
    ComparisonField("first_name", close_edits=2),
    ComparisonField("last_name", close_edits=2),
    ComparisonField("birth_date"),
    ComparisonField("email", close_edits=2),
    ComparisonField("phone"),
]
_BLOCKING_COLUMNS = ["birth_date", *CONTACT_COLUMNS]
BLOCKING_RULES = [
    *(BlockingRule([column], near="name") for column in _BLOCKING_COLUMNS),
    *(
        BlockingRule(["first_name", *column_pair])
        for column_pair in combinations(_BLOCKING_COLUMNS, 2)
    ),
]


def _read_standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize all customer records that have an ID, without deduplicating them."""
    return standardize_contacts(CUSTOMERS.complete(spark, data_dir))


def _valid_contact_columns() -> list[Column]:
    email, phone = col("email"), col("phone")
    return [
        when(email.contains("@"), email).alias("email"),
        when(length(phone) >= MIN_PHONE_DIGITS, phone).alias("phone"),
    ]


def _select_match_fields(standardized_df: DataFrame) -> DataFrame:
    """Select the fields used for matching, replacing empty, placeholder and invalid values with null."""
    return standardized_df.select(
        col("customer_id").alias("id"),
        empty_to_null(col("first_key")).alias("first_name"),
        empty_to_null(col("last_key")).alias("last_name"),
        nullif("birth_date", lit(PLACEHOLDER_BIRTH_DATE).cast("date")).alias(
            "birth_date"
        ),
        *_valid_contact_columns(),
    )


def _full_name() -> Column:
    return concat("first_name", lit(" "), "last_name")


def _cluster_by_contacts(customers_df: DataFrame) -> DataFrame:
    contacts_df = customers_df.select("customer_id", *_valid_contact_columns())
    return cluster_by_identifiers(
        contacts_df, "customer_id", CONTACT_COLUMNS, MAX_CUSTOMERS_PER_CONTACT
    )


@job
def duplicate_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of customer IDs with the same birth date and names within an edit distance of two."""
    customers_df = _select_match_fields(_read_standardized_customers(spark, data_dir))
    names_df = customers_df.select(
        "id", col("birth_date").alias("block"), _full_name().alias("name")
    )
    return find_similar_name_pairs(names_df).toDF(
        "customer_a", "customer_b", "distance"
    )


@job
def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs into connected components linked by shared emails and phone numbers."""
    return _cluster_by_contacts(_read_standardized_customers(spark, data_dir))


@job
def customer_golden_records(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save one golden record per identity cluster, using the latest non-null value of each field.

    Also saves the ``customer_clusters`` table, which maps every customer ID to its golden record.
    """
    workspace = workspace or Workspace.create(spark, "golden")
    customers_df = _read_standardized_customers(spark, data_dir)
    clusters_df = save_table(
        _cluster_by_contacts(customers_df), workspace.table("customer_clusters")
    )
    string_columns = ["first_name", "last_name", *CONTACT_COLUMNS]
    cleaned_df = customers_df.select(
        "customer_id",
        "created_on",
        "birth_date",
        *(empty_to_null(trim(name)).alias(name) for name in string_columns),
    )
    golden_records_df = (
        salted_left_join(cleaned_df, clusters_df, ["customer_id"])
        .groupBy("cluster_id")
        .agg(
            F.max("cluster_size").alias("id_count"),
            F.min("created_on").alias("first_created_on"),
            *(
                latest_non_null(col(name), col("created_on")).alias(name)
                for name in (*string_columns, "birth_date")
            ),
        )
    )
    return save_table(golden_records_df, workspace.table("customer_master"))


@job
def probabilistic_customer_matching(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    silver: str | None = None,
) -> DataFrame:
    """Train an unsupervised record linkage model and score the match probability of customer pairs.

    Two silver customers form a candidate pair if their names are within an edit distance of two and they share
    a birth date, email or phone number. To handle surname changes, they also form a pair if they share a first
    name and two of those three fields. Every candidate pair is scored regardless of block size, but common
    values carry less weight. The output includes per-field agreement levels and the ``rarity`` of the shared
    values, so that a data steward can interpret each score. The learned weights are saved as ``match_weights``.
    """
    workspace = workspace or Workspace.create(spark, "matching")
    with scratch_space(spark, "people") as scratch:
        customers_df = scratch.keep(
            _select_match_fields(
                standardize_contacts(CUSTOMERS.silver(spark, data_dir, silver))
            )
        )
        candidates_df = generate_candidate_pairs(
            customers_df.withColumn("name", _full_name()), BLOCKING_RULES
        )
        scored_df, model = link_records(customers_df, candidates_df, COMPARED_FIELDS)
    save_table(model.describe(spark), workspace.table("match_weights"))
    renamed_df = scored_df.withColumnsRenamed(
        {"id_a": "customer_a", "id_b": "customer_b"}
    )
    return renamed_df.withColumn("is_match", col("match_probability") >= 0.5)
