"""Test record matching against brute-force results and synthetic duplicates."""

import random
import string
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import base64, col, concat, lit, md5, unhex

from cupel.matching import near_names
from cupel.matching.candidates import BlockingRule, generate_candidate_pairs
from cupel.matching.components import connected_components
from cupel.matching.identifiers import cluster_by_identifiers
from cupel.matching.linkage import ComparisonField, link_records
from cupel.matching.references import suggest_parent_ids
from cupel.matching.spellings import group_spellings
from tests.support import make_df, rows_of

NAMES_SCHEMA = "id int, block int, name string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def add_typos(rng, name, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "a", "b", "é"])
            + name[pos + rng.randrange(2) :]
        )
    return name


def test_connected_components_handles_long_chains_and_hubs(spark, either_scale):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((199, leaf) for leaf in range(100, 160)),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)] + [
        (400, 400),
        edges[0],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )
    assert (
        rows_of(
            connected_components(make_df(spark, [*edges, (401, None)], "a int, b int"))
        )
        == expected
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(make_df(spark, [], "a string, b string")).isEmpty()


def test_clustering_ignores_identifiers_shared_by_too_many_distinct_ids(spark):
    rows = [
        ("a", "x", None),
        *[("b", "x", "1")] * 5,
        ("c", None, "1"),
        (None, "x", "2"),
        ("d", None, "x"),
    ]
    rows += [(record_id, "shared", None) for record_id in "efg"]
    records_df = make_df(spark, rows, "id string, email string, phone string")
    clusters_df = cluster_by_identifiers(
        records_df, "id", ["email", "phone"], max_holders=2
    )
    assert rows_of(clusters_df) == [
        *((record_id, "a", 3) for record_id in "abc"),
        *((record_id, record_id, 1) for record_id in "defg"),
    ]


@pytest.mark.parametrize("labelling", [0, 1])
def test_candidate_pairs_match_brute_force_regardless_of_id_assignment(
    spark, either_scale, labelling
):
    rng = random.Random(3)
    names = ["ann lee", "anne lee", "anna leigh", "bo silva", None]
    people = [
        (born, None, rng.choice(names[:2]))
        for born in (3, 21, 400)
        for _ in range(born)
    ]
    people += [
        tuple(map(rng.choice, ([None, 1, 2], [None, "a", "b"], names)))
        for _ in range(90)
    ]
    rows = [
        (key, *person)
        for key, person in zip(
            random.Random(labelling).sample(range(999), len(people)), people
        )
    ]
    similar_names = {
        (a, b) for a in names[:-1] for b in names[:-1] if edit_distance(a, b) <= 2
    }

    def matches_any_rule(a, b):
        same_born, same_email = (a[i] is not None and a[i] == b[i] for i in (1, 2))
        return (same_born and same_email) or (
            (same_born or same_email) and (a[3], b[3]) in similar_names
        )

    rules = [
        BlockingRule(["born"], near="name"),
        BlockingRule(["email"], near="name"),
        BlockingRule(["born", "email"]),
    ]
    pairs_df = generate_candidate_pairs(
        make_df(spark, rows, "id int, born int, email string, name string"), rules
    )
    assert rows_of(pairs_df) == [
        (a[0], b[0]) for a, b in combinations(sorted(rows), 2) if matches_any_rule(a, b)
    ]


@pytest.mark.parametrize("crowd", [near_names.CROWD, 4, 1])
def test_finds_all_similar_name_pairs_regardless_of_bucket_splits(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(near_names, "CROWD", crowd)
    rng = random.Random(crowd)
    base_names = [
        "".join(rng.choices("ab ", k=length)) for length in [*range(1, 18), 40]
    ]
    names = [
        add_typos(rng, base_name, rng.randrange(4))
        for base_name in base_names
        for _ in range(14)
    ]
    names += [f"{'x' * 30}{i}{'y' * 30}" for i in range(980, 1_020)]
    rows = [(rng.randrange(220), rng.randrange(2), name) for name in names]
    expected = {}
    for (a, block_a, name_a), (b, block_b, name_b) in combinations(sorted(rows), 2):
        if (
            a != b
            and block_a == block_b
            and (distance := edit_distance(name_a, name_b)) <= 2
        ):
            expected[a, b] = min(distance, expected.get((a, b), distance))
    pairs_df = near_names.find_similar_name_pairs(make_df(spark, rows, NAMES_SCHEMA))
    assert rows_of(pairs_df) == sorted(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    """Comparing every pair of these names would take 450 million comparisons."""
    suffix = base64(unhex(md5(col("id").cast("string")))).substr(1, 12)
    names_df = spark.range(30_000).select(
        lit(0).alias("block"), concat(lit("x" * 200), suffix).alias("name")
    )
    near_duplicates_df = names_df.limit(3).withColumn("name", concat(lit("y"), "name"))
    assert (
        rows_of(
            near_names.find_similar_names(names_df.union(near_duplicates_df)).select(
                "distance"
            )
        )
        == [(1,)] * 3
    )


def test_pairs_all_records_with_high_frequency_names(spark, as_at_scale):
    records_df = make_df(
        spark,
        [(i, 0, "ann lee" if i % 5 else "anne lee") for i in range(400)],
        NAMES_SCHEMA,
    )
    distance_counts = dict(
        near_names.find_similar_name_pairs(records_df)
        .groupBy("distance")
        .count()
        .collect()
    )
    assert distance_counts == {0: 320 * 319 // 2 + 80 * 79 // 2, 1: 320 * 80}


def test_match_weight_decreases_with_term_frequency(spark):
    emails = (
        ["own"] * 2 + ["family"] * 20 + ["street"] * 21 + ["none"] * 400 + [None] * 50
    )
    first_ids = [emails.index(email) for email in ("own", "family", "street", "none")]
    candidates_df = make_df(
        spark,
        [(first_id, first_id + 1) for first_id in first_ids],
        "id_a int, id_b int",
    )
    scored_df, _ = link_records(
        make_df(spark, enumerate(emails), "id int, email string"),
        candidates_df,
        [ComparisonField("email")],
    )
    rarest_weight, *other_weights = (
        row.match_weight for row in scored_df.orderBy("id_a").collect()
    )
    assert [2 ** (rarest_weight - weight) for weight in other_weights] == pytest.approx(
        [10, 10.5, 200]
    )


def test_unsupervised_linkage_distinguishes_duplicates_from_relatives(spark):
    rng = random.Random(2)

    def random_word():
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    # All person records in this test are synthetic.
    people = [
        (random_word(), random_word(), random_word(), rng.choice("NESW"))
        for _ in range(1_000)
    ]
    duplicates = [
        (
            add_typos(rng, name, 1),
            born,
            rng.choice([phone, phone, random_word(), None]),
            region,
        )
        for name, born, phone, region in people[:150]
    ]
    relatives = [
        (random_word(), random_word(), phone, region)
        for _, _, phone, region in people[150:160]
    ]
    unrelated_pairs = [(i, i + 1) for i in range(200, 500)]
    duplicate_pairs = [(i, 1_000 + i) for i in range(150)]
    household_pairs = [(i, 1_000 + i) for i in range(150, 160)]
    schema = "id int, name string, born string, phone string, region string"
    records_df = make_df(
        spark,
        [(i, *person) for i, person in enumerate(people + duplicates + relatives)],
        schema,
    )
    fields = [
        ComparisonField("name"),
        ComparisonField("born"),
        ComparisonField("phone"),
        ComparisonField("region", close_edits=0),
    ]
    candidates_df = make_df(
        spark, duplicate_pairs + household_pairs + unrelated_pairs, "id_a int, id_b int"
    )
    scored_df, model = link_records(records_df, candidates_df, fields)

    scores = {(row.id_a, row.id_b): row for row in scored_df.collect()}
    assert min(scores[pair].match_probability for pair in duplicate_pairs) > 0.9
    assert max(scores[pair].match_probability for pair in unrelated_pairs) < 0.1
    assert max(scores[pair].match_weight for pair in household_pairs) < min(
        scores[pair].match_weight for pair in duplicate_pairs
    )
    weights = dict(
        model.describe(spark)
        .filter(col("agreement") == "same")
        .select("field", "weight")
        .collect()
    )
    assert weights["region"] == pytest.approx(2, abs=0.3)
    assert weights["born"] > 8


def test_suggest_parent_ids_requires_unambiguous_match(spark):
    parents_df = make_df(
        spark, [("A001",), ("A001",), ("B01",), ("B001",), (" ",)], "id string"
    )
    children_df = make_df(
        spark,
        [("a1",), ("a1",), ("A001",), ("B1",), ("C1",), ("  ",), (None,)],
        "id string",
    )
    assert rows_of(suggest_parent_ids(children_df, parents_df, "id")) == [
        ("a1", "A001", 2)
    ]


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(spark):
    counts = Counter({"inn ltd": 1, "Inn, Ltd.": 2, "INN  LTD": 2, "?": 3, None: 1})
    spellings_df = group_spellings(
        make_df(spark, [(name,) for name in counts.elements()], "name string"), "name"
    )
    assert rows_of(spellings_df) == [("inn ltd", "INN  LTD", 3, 5)]
