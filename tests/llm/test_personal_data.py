"""Every address and number here is made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from headsign.llm import queries
from headsign.llm.deobfuscation import standard_transducers
from headsign.llm.personal_data import (
    KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sha256, read_document_texts

TRANSDUCERS = standard_transducers()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits)
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text):
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_unobfuscated_spans_match_reference_regexes():
    parts = [
        *"aB_@@...-+ (1é",
        "a@b.c",
        "255.",
        "256.",
        "0007.",
        "1.2.3",
        "+44 20",
        "4" + "1" * 15,
    ]
    seen_kinds = set()
    for seed in range(6000):
        text = "".join(random.Random(seed).choices(parts, k=seed % 25))
        spans = [span[:3] for span in find_spans(text, TRANSDUCERS) if not span[3]]
        assert spans == find_reference_spans(text), text
        seen_kinds |= {span[0] for span in spans}
    assert seen_kinds == set(KINDS)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] mail (DOT) example {dot} org"),
        ("email", "jane dot doe AT example dot com"),
        ("email", "jane(at)example.com"),
        ("email", "jane @ example[.]com"),
        ("email", "jаnе＠ехаmрlе。соm"),
        ("email", "𝐣ane\u200b@\u200d\u200bexample.𝐜𝐨𝐦"),
        ("email", "éloïse@exa\u0308mple.com"),
        ("ip", "192[.]168[.]０[.]١٢"),
        ("ip", "one nine two dot zero dot two dot 14"),
        ("card", "four triple one, one one one one 1111-double one-one ONE"),
        ("card", "４１１１\u00a0１１１１–1111\u00ad1111"),
        ("phone", "plus four four two oh seven nine four six 0958"),
        ("phone", "＋1 (five five five) 010-0199"),
    ],
)
def test_obfuscated_spans_map_to_source_offsets(kind, disguised):
    prefix = "😀 İ\u200b two two [dot] see: "
    spans = find_spans(f"{prefix}{disguised}\u200b; thanks", TRANSDUCERS)
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), True)]


def test_no_false_positives_in_ordinary_prose():
    text = "We met at example.com at one. Someone drew a dot at two. Привет. 1 plus 2 is three."
    assert find_spans(text, TRANSDUCERS) == []


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a.", "+1 (", "one ", " at a", "\u200b"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert all(
        end <= 100_000 * len(unit)
        for *_, end, _ in find_spans(unit * 100_000, TRANSDUCERS)
    )


def test_masks_personal_data_and_handles_edge_case_rows(spark):
    pii_text = "é 10.0.0.1@example.com, јane@example.org or 10 dot 0 dot 0 dot 2."
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, pii_text), (0, pii_text), (0, pii_text)]
    docs = documents(spark, rows)
    masked_text = "é <email>, <email> or <ip>."
    expected = [
        (doc_id, masked_text if text == pii_text else text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(collect_sorted_rows(mask_personal_data(docs)), expected)
    span_counts = [len(spans) for _, spans in find_personal_data(docs).collect()]
    assert sorted(span_counts) == [0] * 9 + [5] * 3
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_query_on_sample_documents(spark, folders):
    texts = read_document_texts(folders["larger_sample"])
    actual = collect_sorted_rows(
        queries.personal_data_spans(spark, folders["larger_sample"])
    )
    for (doc_id, text), (*summary, spans) in zip(texts.items(), actual, strict=True):
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        serialized_spans = ",".join(reference_spans)
        assert summary == [
            doc_id,
            *map(serialized_spans.count, KINDS),
            sha256(serialized_spans),
        ]
        assert [
            span for span in spans.split(",") if span in reference_spans
        ] == reference_spans
        # The sample has no obfuscated data, but some email addresses contain accented characters.
        for kind, start, end in (
            span.split(":") for span in {*spans.split(",")} - {*reference_spans, ""}
        ):
            assert kind == "email" and not text[int(start) : int(end)].isascii()
