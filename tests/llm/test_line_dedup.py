from __future__ import annotations

import random

import pytest

from headsign.llm import queries
from headsign.llm.line_dedup import (
    HASH,
    LineIndex,
    drop_repeated_lines,
    drop_seen_lines,
    line_hashes,
    remove_lines,
    repeated_lines,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_query_matches_sql,
    documents,
)


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if first_doc_ids.setdefault(normalize(x), doc_id) == doc_id
            or len(normalize(x)) < 10
        ]
        yield doc_id, text and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


def test_matches_brute_force(spark):
    rng = random.Random(0)
    lines = [
        "",
        "nine char",
        "ten chars!",
        " TEN Chars!\r",
        "😀" * 9,
        "😀" * 10,
        "ÉCOLE PRIMAIRE",
    ]
    lines += ["école primaire", "École primaire\t", "\u00a0ten chars!"]
    lines += [f"line number {n}" for n in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(80)]
    long_text = "\n".join(f"line number {n % 30_000}" for n in range(50_000))
    ids = rng.sample(range(-(2**62), 2**62, 2**40), 200)
    rows = list(
        zip(ids, [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text])
    )
    rows += [
        *rows[:9],
        (ids[0], texts[1]),
        (None, texts[2]),
        (None, "only in a row without id"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        collect_sorted_rows(remove_lines(docs, repeated_lines(docs))),
        list(reference_line_dedup(rows)),
    )


def test_batches_are_compacted_by_level_and_idempotent(spark, tmp_path):
    def ingest_batch(batch_id):
        index = LineIndex(spark, str(tmp_path / "it's an index"), buckets=2, fan_in=2)
        text = f"in every batch\nline number {batch_id}\nline number {batch_id + 1}"
        return index, drop_seen_lines(
            documents(spark, [(100 - batch_id, text)]), index, batch_id
        )

    results = [ingest_batch(batch_id)[1] for batch_id in range(5)]
    index, replayed_df = ingest_batch(2)
    assert collect_sorted_rows(results[0], "text") == [
        ("in every batch\nline number 0\nline number 1",)
    ]
    assert collect_sorted_rows(results[4], "text") == [("line number 5",)]
    assert collect_sorted_rows(replayed_df, "text", "dropped", "`a.b`") == [
        ("line number 3", "extra", "extra")
    ]
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert len(index.obsolete()) == 6

    hashes_df = line_hashes(
        spark.sql("SELECT id AS doc_id, id || ' ten chars' AS text FROM range(9)")
    )
    with pytest.raises(ValueError, match="must rise"):
        index.add(hashes_df, -1)
    index_df = index.read(index.runs()[0]).hint("merge")
    plan = get_executed_plan(hashes_df.join(index_df, list(HASH), "left_anti"))
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_empty_corpus_preserves_columns(spark):
    docs = documents(spark, [])
    result = drop_repeated_lines(docs)
    assert (result.columns, result.count()) == (docs.columns, 0)


def test_query_matches_reference_sql(spark, folders):
    assert_query_matches_sql(
        spark, queries.deduplicated_lines, folders["larger_sample"]
    )
