from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from headsign.llm import queries
from headsign.llm.perfect_hash import PerfectHash
from headsign.llm.token_store import TokenStore, _Encoder, write_token_store
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"


def encode_texts(texts, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def make_word_encoder():
    tokenizer_json = Path(queries.tokenizer_file(queries.WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return _Encoder(tokenizer_json, 1, by_word=True)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_builds_minimal_perfect_hash(count):
    keys = np.arange(count, dtype=np.int64) * 2**20 - 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 4 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 1]))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, BYTE_TOKENIZER])
def test_round_trip_across_multiple_shards_and_index_partitions(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>a \u0301b 'll 123",
        *(generate_text(n, 300) for n in range(90)),
    ]
    doc_ids = sorted(
        [
            -(2**63),
            2**63 - 1,
            *random.Random(0).sample(range(-999, 999), len(texts) - 2),
        ]
    )
    docs = documents(
        spark,
        [
            *zip(doc_ids, texts),
            (doc_ids[4], "two"),
            (doc_ids[4], "one"),
            (None, "no key"),
        ],
    )
    options = {
        "by_word": name != BYTE_TOKENIZER,
        "shard_text_bytes": 50_000,
        "keys_per_part": 5,
    }
    write_token_store(docs, str(tmp_path), queries.tokenizer_file(name), 1, **options)

    store = TokenStore(str(tmp_path))
    expected = encode_texts(texts, name)
    payload = b"".join(
        (tmp_path / shard).read_bytes() for shard in store.shards.values()
    )
    assert len(store.shards) > 3
    assert np.frombuffer(payload, "<u2").tolist() == sum(expected, [])
    assert [store.get(doc_id).tolist() for doc_id in doc_ids] == expected
    assert store.get(1000) is None
    assert not store.locate(np.arange(1000, 9000))["length"].any()

    keys_df = documents(
        spark, [(doc_id,) for doc_id in (*doc_ids, doc_ids[-1], 1000, None)]
    )
    lengths = list(map(len, expected))
    expected_rows = list(zip(doc_ids, accumulate([0, *lengths]), lengths, expected))
    assert collect_sorted_rows(store.read(keys_df)) == [
        *expected_rows,
        expected_rows[-1],
    ]


def test_word_cache_encodes_very_long_texts_correctly(spark, tmp_path):
    phrases = [f"{generate_text(0, 50)} {generate_text(n, 50)} " for n in (1, 2, 3)]
    docs = documents(spark, enumerate(phrase * 6000 for phrase in phrases * 4))
    tokenizer_path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    store = write_token_store(docs, str(tmp_path), tokenizer_path, 70_000, by_word=True)
    for doc_id, token_ids in enumerate(encode_texts(phrases * 4)):
        assert np.array_equal(
            store.get(doc_id), np.append(np.tile(token_ids[:-1], 6000), 70_000)
        )


def test_only_irregular_words_fall_back_to_full_tokenizer(monkeypatch):
    encoder, fallback_words = make_word_encoder(), []
    original_encode_each = encoder._encode_each

    def encode_each_spy(words):
        fallback_words.extend(words.to_pylist())
        return original_encode_each(words)

    monkeypatch.setattr(encoder, "_encode_each", encode_each_spy)
    texts = ["Étoile, étoile. ÉTOILE it's Straße 车站。"]
    assert [encoder.encode(pa.array(texts))[0].tolist()] == encode_texts(texts)
    assert sorted(filter(None, fallback_words)) == [",", ".", "it's", "。"]


def test_word_encoder_matches_reference_tokenizer_on_unicode_text():
    code_points = [
        *range(0x500),
        *range(0x3000, 0x3004),
        *range(0x9F90, 0x9FB0),
        *range(0xFF00, 0xFF20),
    ]
    rng = random.Random(0)
    characters = list(map(chr, code_points))
    fragments = [
        *"aZéÉßЯ车07.,!-/'<>| ",
        "'s",
        "</w>",
        "<|endoftext|>",
        "\u0301",
        "İ",
        "Σ",
    ]
    texts = [f"{c} a{c}B {c}{c}. 1{c}," for c in characters]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    texts.append("".join(map(chr, range(0x4E00, 0x9FA6))))
    token_ids, lengths = make_word_encoder().encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, lengths.cumsum()[:-1])
    ] == encode_texts(texts)


def test_allows_empty_store_and_rejects_invalid_writes(spark, tmp_path):
    docs = documents(spark, [(1, "a")])
    tokenizer_path = queries.tokenizer_file(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="white space"):
        write_token_store(docs, str(tmp_path), tokenizer_path, 1, by_word=True)
    assert (
        write_token_store(docs.limit(0), str(tmp_path), tokenizer_path, 1)
        .read(docs)
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), tokenizer_path, 1)


def test_query_on_sample_documents(spark, folders):
    texts = read_document_texts(folders["sample"])
    token_ids = encode_texts(texts.values())
    lengths = list(map(len, token_ids))
    checksums = [zlib.crc32(np.array(x, "<u4")) for x in token_ids]
    expected = list(zip(texts, accumulate([0, *lengths]), lengths, checksums))
    assert (
        collect_sorted_rows(queries.stored_token_digests(spark, folders["sample"]))
        == expected
    )
