"""Parse SentencePiece model files and normalise text while tracking source offsets."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# SentencePiece's whitespace symbol, and its model type and piece type enum values.
SPACE_SYMBOL = "▁".encode()
UNIGRAM = 1
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Protobuf field numbers of the model, piece, trainer and normaliser messages, then wire types.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP, ADD_DUMMY_SPACE, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
VARINT, FIXED_64, DELIMITED, FIXED_32 = 0, 1, 2, 5

# Maps the start offset of each rule match to its end offset and replacement.
Rules = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A precompiled character map: a double-array trie of byte strings, then their replacements."""

    def __init__(self, blob: bytes):
        trie_size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + trie_size], "<u4").astype(np.int64)
        self.offsets = (self.units >> 10) << ((self.units & 0x200) >> 6)
        self.replacements = blob[4 + trie_size :]

    def longest_matches(self, text: bytes) -> Rules:
        """Return the longest matching rule at each byte offset of the text."""
        if not len(self.units):
            return {}
        # Traverse the trie from all offsets at once, one byte per step. No rule contains 0xFF.
        data = np.frombuffer(text + b"\xff", np.uint8)
        starts = np.arange(len(text))
        nodes = np.full(len(text), self.offsets[0])
        length = 0
        matches = {}
        while len(starts):
            labels = data[starts + length]
            nodes, length = nodes ^ labels, length + 1
            active = (
                (self.units[nodes] & 0x800000FF == labels)
                & (labels != 0)
                & (labels != 0xFF)
            )
            starts, nodes = starts[active], nodes[active]
            has_leaf = self.units[nodes] & 0x100 != 0
            nodes = nodes ^ self.offsets[nodes]
            replacement_offsets = self.units[nodes[has_leaf]] & 0x7FFFFFFF
            for start, offset in zip(
                starts[has_leaf].tolist(), replacement_offsets.tolist()
            ):
                end = self.replacements.index(0, offset)
                matches[start] = start + length, self.replacements[offset:end]
        return matches


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's vocabulary, indexed by token id, and its normaliser settings."""

    serialized: bytes
    pieces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray
    is_unigram: bool
    character_map: CharacterMap
    user_symbols: re.Pattern[bytes] | None
    add_dummy_space: bool
    space_as_suffix: bool
    remove_extra_spaces: bool
    space: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        entries = []
        settings = {TRAINER: {}, NORMALIZER: {}}
        for field_number, value in _fields(serialized):
            if field_number == PIECE:
                entries.append(dict(_fields(value)))
            elif field_number in settings:
                settings[field_number].update(_fields(value))
        trainer = settings[TRAINER]
        normalizer = settings[NORMALIZER]
        symbols = [entry[TEXT] for entry in entries if entry.get(KIND) == USER_DEFINED]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        return cls(
            serialized,
            pieces=[entry[TEXT] for entry in entries],
            scores=np.array(
                [struct.unpack("<f", e.get(SCORE, bytes(4)))[0] for e in entries]
            ),
            kinds=np.array([entry.get(KIND, NORMAL) for entry in entries]),
            is_unigram=trainer.get(MODEL_TYPE, UNIGRAM) == UNIGRAM,
            character_map=CharacterMap(normalizer.get(CHARACTER_MAP, b"")),
            user_symbols=re.compile(symbol_pattern) if symbols else None,
            add_dummy_space=bool(normalizer.get(ADD_DUMMY_SPACE, True)),
            space_as_suffix=bool(trainer.get(SPACE_AS_SUFFIX, False)),
            remove_extra_spaces=bool(normalizer.get(REMOVE_EXTRA_SPACES, True)),
            space=SPACE_SYMBOL if normalizer.get(ESCAPE_SPACES, True) else b" ",
        )

    def without_normalizer(self) -> bytes:
        """Return the serialised model with normalisation disabled, for pre-normalised text.

        The overrides are appended because protobuf keeps the last value of a field.
        """
        empty_map = [CHARACTER_MAP << 3 | DELIMITED, 0]
        disabled_flags = [ADD_DUMMY_SPACE << 3, 0, REMOVE_EXTRA_SPACES << 3, 0]
        overrides = bytes(empty_map + disabled_flags)
        return (
            self.serialized
            + bytes([NORMALIZER << 3 | DELIMITED, len(overrides)])
            + overrides
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus an end offset."""
        rules, start = self._matching_rules(text), 0
        while self.remove_extra_spaces:
            end, replacement = rules.get(start, (start + 1, text[start : start + 1]))
            if replacement != b" ":
                break
            start = end
        if start == len(text):
            return b"", np.array([start], np.int32)

        data, offsets = _replace_prefixes(text, rules)
        if self.remove_extra_spaces:
            # Keep spaces that follow non-space output within the same replacement.
            is_space = data == ord(" ")
            positions = np.arange(len(data))
            first_space = np.maximum.accumulate(np.where(is_space, 0, positions + 1))
            same_rule = offsets[:-1] == offsets[first_space]
            keep_mask = ~is_space | (same_rule & (first_space > 0))
            data = data[keep_mask]
            offsets = offsets[np.append(keep_mask, True)]
        normalized = data.tobytes().replace(b" ", self.space)
        offsets = offsets.repeat(
            np.append(np.where(data == ord(" "), len(self.space), 1), 1)
        )
        if self.add_dummy_space and not self.space_as_suffix:
            normalized = self.space + normalized
            offsets = np.append(np.full(len(self.space), start, np.int32), offsets)
        end = len(normalized)
        while self.remove_extra_spaces and normalized.endswith(self.space, 0, end):
            end -= len(self.space)
        normalized = normalized[:end]
        offsets = offsets[: end + 1]
        if self.add_dummy_space and self.space_as_suffix:
            normalized += self.space
            offsets = np.append(offsets, offsets[-1:].repeat(len(self.space)))
        return normalized, offsets

    def _matching_rules(self, text: bytes) -> Rules:
        """Find rule matches. User-defined symbols override the character map and stay unchanged."""
        rules = self.character_map.longest_matches(text)
        if self.user_symbols:
            rules |= {
                m.start(): (m.end(), m[0]) for m in self.user_symbols.finditer(text)
            }
        return rules


def _replace_prefixes(text: bytes, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """Apply the rules from left to right and return the output bytes and their source offsets."""
    is_char_start = np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
    char_starts = np.maximum.accumulate(
        np.arange(len(text) + 1, dtype=np.int32) * is_char_start
    )
    parts, offsets, cursor = [], [], 0
    for start, (end, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
            offsets += [
                char_starts[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
    replaced = b"".join([*parts, text[cursor:]])
    return np.frombuffer(replaced, np.uint8), np.concatenate(
        [*offsets, char_starts[cursor:]]
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == VARINT:
            yield field_number, read_varint()
        else:
            size = (
                read_varint()
                if wire_type == DELIMITED
                else {FIXED_64: 8, FIXED_32: 4}[wire_type]
            )
            offset += size
            yield field_number, message[offset - size : offset]
