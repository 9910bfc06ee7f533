"""Detect and mask plain or obfuscated PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, transform

from headsign.llm.deobfuscation import Transducer, deobfuscate, standard_transducers
from headsign.llm.tasks import map_texts

KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)

# PII patterns. Each is written so that a search takes linear time on any input.
MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS = range(16, 20)
PHONE_DIGITS = range(8, 16)

Span = tuple[str, int, int, bool]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind and then by position.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points of the original text,
    and a ``disguised`` flag for obfuscated matches. Matches in the original text are always
    reported. Deobfuscation only adds spans, which may overlap the others.

    Null text is treated as empty and has no spans. Rows are processed independently without a
    shuffle, so null and duplicate ids do not affect the result.
    """
    transducers = standard_transducers()

    def detect(text: bytes) -> list:
        return [find_spans(text.decode(), transducers)]

    return map_texts(docs.select("doc_id", "text"), lambda: detect, SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with PII replaced by tags such as ``<email>``.

    Overlapping spans merge into one tag with the earliest span's kind. Null text becomes empty.
    """
    transducers = standard_transducers()

    def mask(encoded: bytes) -> list:
        text, parts, cursor = encoded.decode(), [], 0
        for kind, start, end, _ in sorted(
            find_spans(text, transducers), key=lambda s: s[1]
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return ["".join([*parts, text[cursor:]])]

    return map_texts(docs.select("doc_id", "text"), lambda: mask, "text string")


def spans_as_text(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return concat_ws(",", formatted)


def find_spans(text: str, transducers: Sequence[Transducer]) -> list[Span]:
    """Find PII spans in the original text, plus any that deobfuscation reveals."""
    obfuscated_by_span = dict.fromkeys(_identifiers(text), False)
    deobfuscated, to_source_span = deobfuscate(text, transducers)
    for kind, start, end in _identifiers(deobfuscated):
        obfuscated_by_span.setdefault((kind, *to_source_span(start, end)), True)
    spans = [
        (*span, is_obfuscated) for span, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:]))


def _identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    cursor = 0
    for domain in DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            yield "email", start, (cursor := domain.end())
    for match in IP.finditer(text):
        # Equal-length digit strings compare numerically, so long runs never need parsing.
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if len(digits := _digits(match[0])) in CARD_DIGITS and _passes_luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if len(_digits(match[0])) in PHONE_DIGITS:
            yield "phone", *match.span()


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
