"""Transducers that deobfuscate identifiers while tracking offsets into the source text."""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

# Cyrillic and Greek letters and other symbols, mapped to the ASCII characters they resemble.
CONFUSABLES = {
    "асԁеһіјкӏмпорԛѕтѵԝху": "acdehijklmnopqstvwxy",
    "АВСЕНІЈКМОРЅТХУ": "abcehijkmopstxy",
    "αεικνορτυχ": "aeikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "abezhikmnoptyx",
    "ɑßɡıłø。｡−": "abgilo..-",
}
# English words for digits, digit repetition, and the plus sign before a phone number.
DIGIT_WORDS = {
    "zero": "0",
    "oh": "0",
    "one": "1",
    "two": "2",
    "three": "3",
    "four": "4",
    "five": "5",
    "six": "6",
    "seven": "7",
    "eight": "8",
    "nine": "9",
}
REPEAT_WORDS = {"double": 2, "triple": 3}
PLUS_WORD = "plus"
ACCENTS = "".join(map(chr, range(0x300, 0x370)))
LAST_FOLDED_CODE_POINT = 0x1FFFF


class Alignment:
    """Tracks the input and output offsets of the spans that a transducer rewrote."""

    def __init__(self) -> None:
        self._starts, self._edits = [0], [(0, 0, 0)]

    def record(self, start: int, end: int, length: int) -> None:
        """Record that the input from ``start`` to ``end`` was replaced by ``length`` characters."""
        output_end, _, input_end = self._edits[-1]
        self._starts.append(output_end + start - input_end)
        self._edits.append((self._starts[-1] + length, start, end))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map an output span to its input span, expanded to fully cover any edit it overlaps."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        output_end, start, end = self._edits[bisect_right(self._starts, offset) - 1]
        input_offset = end + offset - output_end
        return (start, end) if offset < output_end else (input_offset, input_offset + 1)


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern from left to right, leaving other text unchanged."""

    pattern: re.Pattern[str]
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace(match: re.Match[str]) -> str:
            output = self.rewrite(match[0])
            if len(output) != len(match[0]):
                alignment.record(*match.span(), len(output))
            return output

        return self.pattern.sub(replace, text), alignment


def deobfuscate(
    text: str, transducers: Sequence[Transducer]
) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Return the deobfuscated, lowercased text and a function mapping its spans to the source."""
    text = text.encode().lower().decode()
    alignments = []
    for transducer in transducers:
        text, alignment = transducer.apply(text)
        alignments.append(alignment)

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for alignment in reversed(alignments):
            start, end = alignment.source_span(start, end)
        return start, end

    return text, to_source_span


def standard_transducers() -> list[Transducer]:
    """Build the default transducers.

    They drop invisible characters, fold homoglyphs, parse digit words, and restore "@" and ".".
    """
    digit = "|".join(DIGIT_WORDS)
    spelled = rf"(?:(?:{'|'.join(REPEAT_WORDS)}) )?(?:{digit})\b"
    number = (
        rf"\b(?:{PLUS_WORD} ?(?=[0-9]|{spelled})|{spelled}(?:(?:, | |-){spelled})*+)"
    )

    def build_symbol_pattern(word: str, symbol: str) -> str:
        return rf" ?[\[({{<] ?(?:{word}|{symbol}) ?[\])}}>] ?|_{word}_| -{word}- | {symbol} "

    dot = rf"(?:{build_symbol_pattern('dot', '[.]')}| dot )"
    # A bare "at" is an ordinary word, unless the domain after it also has an obfuscated dot.
    at = rf"(?:{build_symbol_pattern('at', '@')}| at (?=[a-z0-9-][a-z0-9.-]*+{dot}[a-z]))"
    invisible = _invisible_characters()
    homoglyphs = _homoglyphs()
    return [
        Transducer(re.compile(f"[{invisible}]"), lambda _: ""),
        # Each homoglyph maps to one character, so folding a whole line preserves its offsets.
        Transducer(
            re.compile(r"[^\x00-\x7f].*"), lambda line: line.translate(homoglyphs)
        ),
        Transducer(re.compile(number), _digits),
        Transducer(re.compile(rf"(?=[ \[({{<_]){at}"), lambda _: "@"),
        Transducer(re.compile(rf"(?=[ \[({{<_]){dot}"), lambda _: "."),
    ]


def _digits(spelled_number: str) -> str:
    digits, repeats = [], 1
    for word in re.findall("[a-z]+", spelled_number):
        digits.append("+" if word == PLUS_WORD else DIGIT_WORDS.get(word, "") * repeats)
        repeats = REPEAT_WORDS.get(word, 1)
    return "".join(digits)


def _invisible_characters() -> str:
    """Return zero-width characters: Unicode format characters and combining accents."""
    format_chars = (
        c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Cf"
    )
    return "".join(format_chars) + ACCENTS


def _homoglyphs() -> dict[int, str]:
    """Map Unicode digits, dashes, and accented, full-width, bold or circled characters to ASCII."""
    table = {}
    for character in map(chr, range(0x80, LAST_FOLDED_CODE_POINT + 1)):
        category = unicodedata.category(character)
        normalized = unicodedata.normalize("NFKD", character).rstrip(ACCENTS)
        if category == "Nd":
            table[ord(character)] = str(unicodedata.decimal(character))
        elif category == "Pd":
            table[ord(character)] = "-"
        elif len(normalized) == 1 and normalized in string.printable:
            table[ord(character)] = normalized.lower()
    for confusables, replacements in CONFUSABLES.items():
        table.update(zip(map(ord, confusables), replacements, strict=True))
    return table
