"""Tests for the URL filter. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from headsign.llm import queries
from headsign.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    lexical_features,
    train_url_model,
)
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import generate_text, table

PAGES = "page_id bigint, url string"
LABELLED = "url string, verdict string"


def example(number):
    """Generate a labelled URL. Each kind of blocked URL is distinguished by a different feature."""
    rng = random.Random(number)
    domain = generate_text(number, 1)
    tld = rng.choice(["com", "org", "net"])
    path = "/".join(generate_text(-number, rng.randint(1, 3)).split())
    kind = number % 8
    if kind == 0:
        domain = f"{rng.getrandbits(28):07d}"[:7]
    elif kind == 1:
        tld = rng.choice(["xyz", "top"])
    elif kind == 2:
        path += "?" + "&".join(f"{key}=x" for key in "abcdef"[: rng.randint(3, 6)])
    elif kind == 3:
        path += "?page=next"
    return f"https://{domain}.{tld}/{path}", BLOCK if kind < 3 else ALLOW


def test_uses_longest_matching_rule_with_model_fallback(spark):
    long_path = "/" + "a" * 100_000
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "x://org/fr/a\nb://c": ("org", "/fr/a\nb://c", "org/fr/", ALLOW),
        f"http://net{long_path}": ("net", long_path, "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://É.net:80/": ("É.net:80", "/", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (None, ""), (9, None)]
    pages_df = table(spark, rows, PAGES)
    untrained_model = train_url_model(table(spark, [], LABELLED))
    classified_df = classify_urls(pages_df, queries.URL_RULES, untrained_model)
    assert_same_rows(
        collect_sorted_rows(classified_df),
        [(page_id, *cases[url], 0.0) for page_id, url in rows],
    )
    assert classify_urls(pages_df.limit(0), [], untrained_model).isEmpty()


def test_lexical_features(spark):
    rows = [("ab12/?a=1&b#&=c", "aabb", "/x//y")]
    parsed_df = table(spark, rows, "url string, host string, path string")
    features = parsed_df.withColumns(lexical_features()).first()
    names = (
        "host_entropy",
        "path_depth",
        "parameters",
        "parameters_with_value",
        "digit_ratio",
    )
    assert [features[name] for name in names] == pytest.approx([1, 2, 2, 1, 0.2])


def test_holdout_accuracy_without_udf_or_shuffle(spark):
    labelled_df = table(
        spark, [*map(example, range(900)), (None, ALLOW), ("a://b", None)], LABELLED
    )
    model = train_url_model(labelled_df, max_urls=600, trees=6)
    holdout = {page_id: example(page_id) for page_id in range(1000, 1400)}
    pages_df = table(
        spark, [(page_id, url) for page_id, (url, _) in holdout.items()], PAGES
    )
    classified_df = classify_urls(pages_df, [], model)
    verdicts = collect_sorted_rows(classified_df, "page_id", "verdict")
    assert (
        sum(verdict == holdout[page_id][1] for page_id, verdict in verdicts)
        >= 0.97 * 400
    )
    assert not re.search("Exchange hash|Python|UDF", get_executed_plan(classified_df))


def test_url_verdicts_on_sample_pages(spark, folders):
    rows = queries.url_verdicts(spark, folders["larger_sample"]).collect()
    assert (
        len(rows)
        == queries.read_table(spark, folders["larger_sample"], "pages").count()
    )
    model_matches = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK) for row in rows
    ]
    assert all(is_match for is_match, row in zip(model_matches, rows) if not row.rule)
    assert sum(model_matches) > 0.85 * len(rows)
