"""End-to-end tests for the corpus pipeline, using a corpus seeded with a test case for each stage."""

import random

import pytest
from pyspark.sql.functions import col, length, lit

from corpus_pipeline import STAGES, run
from cupel.llm.queries import read_table
from cupel.sources.workspace import Workspace
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    random_words,
)
from tests.support import make_df, rows_of

CLEAN, NEAR_COPY, SHORT_COPY, SAME_SHORT_COPY, TOXIC, LEAKED, *FOOTED = range(
    10_000, 10_009
)
FOOTER = "A made-up footer that three documents end in."


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Run the stages in order on the seeded corpus and return the input and each stage's output by name."""
    rng = random.Random(0)
    workspace = Workspace.create(spark, "planted")
    original_words = random_words(rng, 300)
    benchmark_text = read_table(spark, corpus, "benchmark").first().text
    # Synthetic test data.
    seeded_rows = [
        (CLEAN, " ".join(original_words)),
        (NEAR_COPY, " ".join(replace_random_words(rng, original_words, 3))),
        *((doc_id, "too short a line") for doc_id in (SHORT_COPY, SAME_SHORT_COPY)),
        (TOXIC, "you stupid idiot, you pathetic loser, worthless scum and moron"),
        (LEAKED, " ".join([*random_words(rng, 200), benchmark_text])),
        *(
            (doc_id, f"{' '.join(random_words(rng, 30))}\n{FOOTER}")
            for doc_id in FOOTED
        ),
    ]
    docs = read_table(spark, corpus, "documents").unionByName(
        make_df(spark, seeded_rows + EDGE_CASE_ROWS, DOCS_SCHEMA), True
    )
    stage_outputs = {
        "input": workspace.keep(
            docs.withColumns(
                {
                    name: lit(name)
                    for name in [*COLLIDING_COLUMN_NAMES, "n_lines", "score"]
                }
            )
        )
    }
    for (name, stage), previous_name in zip(STAGES, ["input", *dict(STAGES)]):
        stage_outputs[name] = workspace.keep(
            stage(spark, stage_outputs[previous_name], corpus)
        )
    return stage_outputs


def test_each_stage_drops_only_its_target_documents(outputs):
    is_seeded = col("doc_id").between(CLEAN, max(FOOTED))
    ids_per_stage = [
        {row.doc_id for row in docs.filter(is_seeded).collect()}
        for docs in outputs.values()
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ]
    assert dropped_ids == [
        {TOXIC},
        set(),
        {NEAR_COPY, SAME_SHORT_COPY},
        {LEAKED},
        set(),
    ]


def test_line_dedup_keeps_one_occurrence_and_updates_lengths(outputs):
    deduplicated_df = outputs["line_dedup"]
    assert rows_of(
        deduplicated_df.filter(col("text").contains(FOOTER)).select("doc_id")
    ) == [(max(FOOTED),)]
    assert deduplicated_df.filter(col("n_chars") != length("text")).isEmpty()
    assert deduplicated_df.count() == outputs["toxicity"].count()


def test_all_stages_except_last_preserve_schema(outputs):
    *filtered_dfs, tokens_df = outputs.values()
    assert all(docs.dtypes == filtered_dfs[0].dtypes for docs in filtered_dfs)
    assert rows_of(tokens_df.select("doc_id")) == rows_of(
        filtered_dfs[-1].select("doc_id")
    )
    assert 0.75 * filtered_dfs[0].count() < tokens_df.count()


def test_handles_empty_corpus(spark, corpus, workspace):
    for name in ("documents", "labels", "benchmark"):
        workspace.keep(read_table(spark, corpus, name).limit(0), f"{name}.parquet")
    assert run(spark, workspace.root).isEmpty()
