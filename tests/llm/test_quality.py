from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from headsign.llm import queries
from headsign.llm.quality import (
    drop_low_quality,
    fit_beta_prior,
    evaluate_quality,
    measure_documents,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_without_shuffle_or_python_udfs(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=n)) for n in range(5, 90, 2)
    ]
    long_text = f"{generate_text(1, 60_000)} {generate_text(1, 30_000)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        "<a> & #b\n \n \n<a> & #b",
        long_text,
    ]
    metrics_df = measure_documents(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(metrics_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *compute_expected_counts(t)) for n, t in enumerate(texts)
    ]
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(metrics_df))


def test_each_rule_flags_its_violation_and_passes_clean_text(spark):
    # The insults are made up for the test.
    texts_by_rule = {
        "too_short": generate_text(1, 19),
        "repeated_passages": f"{generate_text(2, 10)} {generate_text(3, 30)} {generate_text(2, 10)}",
        "repeated_lines": "\n".join(
            [generate_text(4, 40), "menu", generate_text(5, 9), "menu", "menu"]
        ),
        "symbols": generate_text(6, 40).replace(" ", " | "),
        "shouting": generate_text(7, 40).upper(),
        "insults": f"You Idiot {generate_text(8, 90)} morons!",
    }
    clean_texts = [
        generate_text(9, 20),
        f"Take the trash out & {generate_text(10, 40)}",
    ]
    verdicts_df = evaluate_quality(
        documents(spark, enumerate([*texts_by_rule.values(), *clean_texts]))
    )
    expected = [([rule], False) for rule in texts_by_rule] + [([], True)] * 2
    assert [
        row[1:]
        for row in collect_sorted_rows(verdicts_df, "doc_id", "failed_rules", "kept")
    ] == expected


def test_blocks_high_failure_rate_host_only_with_enough_samples(spark):
    source_stats = {f"site{n}.example": (n % 4 * 3, 40) for n in range(20)}
    source_stats |= {
        "https://WWW.Spam.example:80/a": (36, 40),
        "new.example": (2, 3),
        None: (9, 10),
    }
    rows = [
        ("short" if n < num_failed else generate_text(n, 25), source)
        for source, (num_failed, num_docs) in source_stats.items()
        for n in range(num_docs)
    ]
    docs = documents(spark, [(n, *row) for n, row in enumerate(rows)])
    verdicts_df = evaluate_quality(docs)
    assert collect_sorted_rows(drop_low_quality(docs), "doc_id") == collect_sorted_rows(
        verdicts_df.filter("kept"), "doc_id"
    )
    passing_df = verdicts_df.filter("size(failed_rules) = 0")
    host_verdicts = {
        row[0]: row[1:]
        for row in collect_sorted_rows(passing_df, "host", "kept", "host_failure_rate")
    }
    assert [host for host, (is_kept, _) in host_verdicts.items() if not is_kept] == [
        "spam.example"
    ]
    assert 0.8 < host_verdicts["spam.example"][1] < 0.9
    assert 0.15 < host_verdicts["new.example"][1] < 0.5
    assert host_verdicts[None] == (True, None)


def test_recovers_beta_prior_from_simulated_hosts():
    rng, host_stats = random.Random(1), []
    for _ in range(3000):
        num_docs, failure_rate = rng.randint(1, 80), rng.betavariate(2, 8)
        host_stats.append(
            (sum(rng.random() < failure_rate for _ in range(num_docs)), num_docs)
        )
    sums = [
        sum(column)
        for column in zip(*[(n, x, n * n, x * x / n) for x, n in host_stats])
    ]
    assert fit_beta_prior(len(host_stats), *sums) == pytest.approx((0.2, 10), rel=0.1)


def test_filter_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    clean_text = generate_text(1, 30)
    rows = [
        (1, clean_text, "a"),
        (1, clean_text, "a"),
        (1, None, "a"),
        (None, clean_text, None),
        (None, "", "a"),
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        collect_sorted_rows(drop_low_quality(docs)),
        collect_sorted_rows(docs.filter(docs["text"] == clean_text)),
    )
    assert "Exchange hash" not in get_executed_plan(drop_low_quality(docs))
    assert drop_low_quality(docs.limit(0)).isEmpty()


def test_query_on_sample_documents(spark, folders):
    counts = {
        n: compute_expected_counts(text)
        for n, text in read_document_texts(folders["sample"]).items()
    }
    expected = [(n, *c, c[0] < 20 or 100 * c[4] > 30 * c[0]) for n, c in counts.items()]
    verdicts_df = queries.quality_verdicts(spark, folders["sample"])
    assert (
        collect_sorted_rows(verdicts_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )

    labelled_df = verdicts_df.join(
        queries.read_table(spark, folders["sample"], "labels"), "doc_id"
    )
    labelled_rows = collect_sorted_rows(
        labelled_df.filter("NOT base_failed AND toxic = 0"), "quality", "kept"
    )
    assert sum(label == is_kept for label, is_kept in labelled_rows) >= 0.98 * len(
        labelled_rows
    )
