"""A fast path for encoding plain words with lowercasing byte-level BPE tokenizers like CLIP's.

For short words, ``tokenizers`` spends most of its time on normalisation and pre-tokenization. For
the common characters below, those steps only lowercase and split on letters, digits and
punctuation. Arrow vectorises that work, and the letter runs go directly to the BPE model.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

LOWER_LETTERS = "a-zß-öø-ÿа-яё一-龥"
UPPER_LETTERS = "A-ZÀ-ÖØ-ÞА-ЯЁ"
# Excludes the apostrophe, which may start a contraction, and "<", which may start a special token.
MARKS = r"!-&(-/:;=-@\[-`{-~、。，！？"
RUNS_PER_CALL = 256

NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PIECE},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
WORD_END = "</w>"


class PlainWords:
    """A fast encoder that produces the same ids as any tokenizer accepted by :meth:`suits`."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = Tokenizer(tokenizer.model)
        vocabulary = tokenizer.get_vocab()
        self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_run[
            [i for token, i in vocabulary.items() if token.endswith(WORD_END)]
        ] = True
        # A byte-level vocabulary maps unprintable bytes to code points above 255.
        unprintable = [*range(33), *range(127, 161), 173]
        self.spelling = np.arange(256, dtype="<u2")
        self.spelling[unprintable] = 256 + np.arange(len(unprintable))

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        config = json.loads(tokenizer_json)
        return (
            (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
            and config["model"].get("end_of_word_suffix") == WORD_END
            and sum(token[1:] == WORD_END for token in config["model"]["vocab"]) == 256
            and all("<" in token["content"] for token in config["added_tokens"])
        )

    @staticmethod
    def spaced_out(words: pa.Array) -> pa.Array:
        """Lowercase plain words and space-separate their pre-tokens. Other words are unchanged."""
        is_plain = pc.match_substring_regex(
            words, f"^[{LOWER_LETTERS}{UPPER_LETTERS}0-9{MARKS}]+$"
        )
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{MARKS}]+|[0-9]", r" \0 "
        )
        return pc.if_else(is_plain, pretokenized, words)

    @staticmethod
    def is_run(words: pa.Array) -> pa.BooleanArray:
        return pc.match_substring_regex(words, f"^[{LOWER_LETTERS}]+$")

    def encode_runs(self, runs: pa.Array, id_dtype: str) -> pa.ListArray:
        """Return the token ids of words that consist only of lowercase letters."""
        id_chunks = [np.empty(0, id_dtype)]
        for start in range(0, len(runs), RUNS_PER_CALL):
            text = " ".join(
                runs.slice(start, RUNS_PER_CALL).to_numpy(zero_copy_only=False)
            )
            mapped_bytes = self.spelling[
                np.frombuffer(text.encode(), np.uint8)
            ].tobytes()
            pretokens = mapped_bytes.decode("utf-16-le").split(
                chr(self.spelling[ord(" ")])
            )
            (encoding,) = self.model.encode_batch_fast(
                [pretokens], is_pretokenized=True
            )
            id_chunks.append(np.array(encoding.ids, id_dtype))
        ids = np.concatenate(id_chunks)
        offsets = np.append(0, np.flatnonzero(self.ends_run[ids]) + 1)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
