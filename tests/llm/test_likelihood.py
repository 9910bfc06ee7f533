from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from headsign.llm import queries
from headsign.llm.lattice import Lattice, Vocabulary
from headsign.llm.likelihood import FREQUENT_WORD_BYTES, score_documents
from headsign.llm.piece_model import PieceModel
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    read_document_texts,
    split_words,
)
from tests.llm.test_pieces import serialize_piece

# A synthetic unigram vocabulary.
SCORES = {
    "▁": -3,
    "a": -1.5,
    "b": -2,
    "▁a": -2.5,
    "ab": -2,
    "▁ab": -4,
    "bab": -5,
    "é": -6,
}
MODEL = PieceModel.parse(
    serialize_piece("<unk>", 0, 2)
    + b"".join(serialize_piece(*entry) for entry in SCORES.items())
)
UNITS = [*(bytes([byte]) for byte in range(256)), *map(str.encode, SCORES)]
PRIOR = np.exp(Vocabulary.of(MODEL).log_probabilities)


def enumerate_segmentations(token):
    def segment(suffix):
        matches = [
            (n, suffix[len(unit) :])
            for n, unit in enumerate(UNITS)
            if suffix.startswith(unit)
        ]
        return (
            [[n, *tail] for n, remainder in matches for tail in segment(remainder)]
            if suffix
            else [[]]
        )

    return segment(f"▁{token}".encode()) if token else [[len(UNITS)]]


def probability(token, weights):
    return sum(weights[path].prod() for path in enumerate_segmentations(token))


def tokenize_text(text):
    return [*split_words(ascii_lower(text or "")), ""]


def expected_base_columns(text, counts):
    tokens = tokenize_text(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        counts.total(),
        base_score,
    )


def test_vocabulary_normalizes_scores_and_ranks_preserving_unigram_ratios():
    assert PRIOR.sum() == pytest.approx(1)
    assert np.diff(np.log(PRIOR[256:-1])) == pytest.approx(
        np.diff(list(SCORES.values()))
    )
    ranked_vocab = Vocabulary.of(
        PieceModel.load(queries.tokenizer_file(queries.PIECE_MODEL))
    )
    assert np.exp(ranked_vocab.log_probabilities).sum() == pytest.approx(1)


def test_very_long_word_does_not_underflow():
    lattice = Lattice(Vocabulary.of(MODEL), [b"x", b"x" * 70_000])
    short_score, long_score = lattice.log_likelihoods(np.log(PRIOR))
    assert long_score == pytest.approx(short_score + 69_999 * math.log(PRIOR[ord("x")]))


@pytest.mark.parametrize("broadcast", [0, 600, FREQUENT_WORD_BYTES])
def test_scores_match_brute_force_segmentation(spark, broadcast):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "ab AB abab\nbab",
        "é a b a",
        "babab Ab",
        "ab " * 5000,
    ]
    rows = [*enumerate(texts), (None, "ab b"), (10, texts[10]), (10, "a")]
    held_out = [doc_id is not None and doc_id % 3 == 1 for doc_id, _ in rows]
    training_texts = [
        text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out
    ]
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    adapted_weights = PRIOR * len(PRIOR)
    for token, count in counts.items():
        token_probability = probability(token, PRIOR)
        for path in enumerate_segmentations(token):
            np.add.at(
                adapted_weights, path, count * PRIOR[path].prod() / token_probability
            )

    def score(text, weights):
        token_counts = Counter(tokenize_text(text)).items()
        return sum(
            n * math.log10(probability(token, weights / weights.sum()))
            for token, n in token_counts
        )

    expected = [
        (
            doc_id,
            is_held_out,
            *expected_base_columns(text, counts),
            score(text, adapted_weights),
            score(text, PRIOR),
        )
        for (doc_id, text), is_held_out in zip(rows, held_out)
    ]
    scored_df = score_documents(
        documents(spark, rows), MODEL, col("doc_id") % 3 == 1, 1, broadcast
    )
    assert_same_rows(collect_sorted_rows(scored_df), expected)


def test_scores_fall_back_to_prior_without_training_rows(spark):
    docs = documents(spark, [(1, "ab")])
    expected = math.log10(probability("ab", PRIOR) * PRIOR[-1])
    scored_rows = collect_sorted_rows(score_documents(docs, MODEL, lit(True)))
    assert_same_rows(scored_rows, [(1, True, 2, 0, 0, 0.0, expected, expected)])
    assert score_documents(documents(spark, []), MODEL, lit(False)).isEmpty()


def test_query_adaptation_improves_held_out_likelihood(spark, folders):
    texts = read_document_texts(folders["sample"])
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        x for n, text in texts.items() if not held_out[n] for x in tokenize_text(text)
    )
    scored_rows = collect_sorted_rows(
        queries.document_likelihoods(spark, folders["sample"])
    )
    expected = [
        (n, held_out[n], *expected_base_columns(text, counts))
        for n, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in scored_rows], expected)
    adapted_score, prior_score = np.sum(
        [row[6:] for row in scored_rows if row[1]], axis=0
    )
    assert 0.8 * prior_score < adapted_score < 0
