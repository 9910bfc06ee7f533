from __future__ import annotations

import random

from headsign.llm import queries
from headsign.llm.insults import count_insults, learn_insults
from headsign.llm.text import text_of
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# The insults are made up for the test.
SLURS = ("grébuche", "schnorf", "zañudo", "blorf")
VOCABULARY = generate_text(0, 1500).split()


def sample_text(seed, toxic):
    rng = random.Random(seed)
    words = ["the", *rng.choices(VOCABULARY, k=100), *rng.sample(SLURS, 2 * toxic)]
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


def make_labelled_dfs(spark, examples):
    """Build the documents and labels DataFrames from (text, label) pairs."""
    texts, toxic = zip(*examples)
    return documents(spark, enumerate(texts)), table(
        spark, enumerate(toxic), LABELS_SCHEMA
    )


def examples(toxic, clean):
    return [(sample_text(n, n < toxic), int(n < toxic)) for n in range(toxic + clean)]


def test_counts_whole_words_case_insensitively_including_plurals(spark):
    texts = ["Schnorf! GRÉBUCHES, (schnorf)", "schnorfel unschnorf", *EDGE_CASE_TEXTS]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id",
        count_insults(text_of(), SLURS).alias("n"),
        count_insults(text_of(), ()),
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [(3, 0)] + [
        (0, 0)
    ] * (len(texts) - 1)


def test_learned_insults_reject_unlabelled_toxic_documents(spark, tmp_path):
    docs, labels = make_labelled_dfs(spark, examples(toxic=80, clean=520))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.quality_verdicts(spark, str(tmp_path)).filter("NOT kept").isEmpty()
    labels.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    rejected_df = queries.quality_verdicts(spark, str(tmp_path)).filter("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id", "failed_rules") == [
        (n, "insults") for n in range(80)
    ]


def test_toxic_near_duplicates_do_not_bias_learned_insults(spark):
    near_duplicates = [
        (mutate_text(sample_text(0, True), seed % 3, seed), 1) for seed in range(200)
    ]
    learned = learn_insults(
        *make_labelled_dfs(spark, examples(toxic=40, clean=300) + near_duplicates)
    )
    assert sorted(learned) == sorted(SLURS)


def test_common_words_are_not_learned_from_mostly_toxic_examples(spark):
    docs, labels = make_labelled_dfs(spark, examples(toxic=400, clean=150))
    learned = learn_insults(docs, labels)
    assert sorted(learned) == sorted(SLURS)
    assert learn_insults(docs, labels, max_words=2) == learned[:2]
    assert learn_insults(docs, labels, max_examples=6) == ()
    assert learn_insults(docs, labels.filter("toxic = 1")) == ()


def test_learns_no_insults_from_edge_case_rows_or_empty_tables(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "schnorf"),
        *[(20, f"schnorf {n}") for n in range(30)],
    ]
    label_rows = [
        *((n, n % 2) for n in range(12)),
        (None, 1),
        (4, None),
        (20, 0),
        *[(20, 1)] * 30,
    ]
    docs = documents(spark, rows)
    labels = table(spark, label_rows, LABELS_SCHEMA)
    assert learn_insults(docs, labels) == ()
    assert (
        learn_insults(docs.limit(0), labels)
        == learn_insults(docs, labels.limit(0))
        == ()
    )
