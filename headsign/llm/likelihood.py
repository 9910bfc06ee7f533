"""Score documents by their likelihood under a unigram subword model.

The probability of a text is the sum over all its segmentations (Kudo, "Subword Regularization", ACL
2018). Subword pieces never span whitespace, so this sum factorizes over words and each distinct
word's lattice is evaluated only once, regardless of its corpus frequency.

The vocabulary is pretrained and fixed. Its scores weight the segmentations of the training text,
and the expected piece counts are then used to adapt those scores to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from headsign.llm.lattice import Lattice, Vocabulary
from headsign.llm.piece_model import PieceModel
from headsign.llm.tasks import chunk_batches, with_valid_text
from headsign.session import materialize, materialize_measured

TEXT_CHUNK_BYTES = 2**22
LATTICE_BYTES = 2**16
# Maximum size of the broadcast table of frequent words and their scores.
FREQUENT_WORD_BYTES = 2**26
BYTES_PER_SCORED_WORD = 40
# Per-token values that are summed for each document.
SUM_COLUMNS = ("n_known", "base_score", "score", "vocabulary_score")
SUM_SCHEMA = ", ".join(f"{name} double" for name in SUM_COLUMNS)

Batches = Iterable[pa.RecordBatch]


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    adaptation_steps: int = 1,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, then score all rows.

    Each text is tokenized into ASCII-lowercased words followed by one end-of-text token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and three log10 probabilities:

    * ``base_score``: a word-level baseline with add-0.5 smoothing;
    * ``score``: the lattice likelihood using the adapted scores;
    * ``vocabulary_score``: the lattice likelihood using the vocabulary's original scores.

    Null text is treated as empty and has only the end-of-text token. Every row is counted and
    scored, including rows with null or duplicate IDs. If there are no training rows, ``score``
    equals ``vocabulary_score``.
    """
    prepared_docs = with_valid_text(
        docs.select(
            col("doc_id").cast("bigint"),
            coalesce(held_out, lit(False)).alias("held_out"),
            "text",
        )
    )
    token_counts, totals = materialize_measured(
        count_tokens(prepared_docs),
        uses=zeroifnull(F.sum("uses")),
        trained=zeroifnull(F.sum("trained")),
        distinct=count_if(col("trained") > 0),
    )
    vocabulary = Vocabulary.of(model)
    weights = vocabulary.log_probabilities
    for _ in range(adaptation_steps):
        weights = _adapt(token_counts, vocabulary, weights)

    smoothed_total = totals["trained"] + 0.5 * (totals["distinct"] + 1)
    tokens = materialize(
        _score_tokens(token_counts, vocabulary, weights).withColumns(
            {
                "n_known": (col("trained") > 0).cast("double"),
                "base_score": log10((col("trained") + 0.5) / smoothed_total),
            }
        )
    )
    # A token is frequent if its share of all occurrences is at least its share of the byte budget.
    # This bounds the broadcast size and leaves no hot keys among the remaining tokens.
    entry_bytes = octet_length("token").cast("double") + BYTES_PER_SCORED_WORD
    is_frequent = (
        col("uses") * float(frequent_word_bytes) >= entry_bytes * totals["uses"]
    )
    doc_scores = _sum_over_tokens(
        prepared_docs, tokens.filter(is_frequent), tokens.filter(~is_frequent)
    )
    return doc_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("bigint"),
        lit(totals["trained"]).cast("bigint").alias("train_tokens"),
        *SUM_COLUMNS[1:],
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count each ``token`` across all rows (``uses``) and across training rows (``trained``).

    The end-of-text token is the empty string.
    """

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, max_bytes=TEXT_CHUNK_BYTES):
            unique_tokens, token_ids, row_ids = _tokenize(chunk["text"])
            train_mask = ~chunk["held_out"].to_numpy(zero_copy_only=False)[row_ids]
            train_counts = np.bincount(
                token_ids[train_mask], minlength=len(unique_tokens)
            )
            counts = np.bincount(token_ids)
            yield pa.record_batch(
                {"token": unique_tokens, "uses": counts, "trained": train_counts}
            )

    partial_counts = docs.mapInArrow(
        count_partition, "token string, uses bigint, trained bigint"
    )
    return partial_counts.groupBy("token").agg(
        *[F.sum(name).alias(name) for name in ("uses", "trained")]
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, plus the token index and row index of each occurrence."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    is_word = pc.not_equal(words.flatten(), "")
    tokens = pa.concat_arrays(
        [words.flatten().filter(is_word), pa.repeat("", len(texts))]
    )
    row_ids = np.append(
        pc.list_parent_indices(words).filter(is_word), np.arange(len(texts))
    )
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), row_ids


def _lattices(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for chunk in chunk_batches(batches, "token", LATTICE_BYTES):
        yield chunk, Lattice(
            vocabulary, chunk["token"].cast(pa.large_binary()).to_pylist()
        )


def _adapt(
    token_counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximization step and return the updated log probabilities.

    The vocabulary's original scores act as a prior, averaging one pseudocount per subword unit.
    """

    def compute_expected_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        unit_counts = np.zeros(len(weights))
        for chunk, lattice in _lattices(batches, vocabulary):
            unit_counts += lattice.expected_counts(weights, chunk["trained"].to_numpy())
        nonzero_units = np.flatnonzero(unit_counts)
        yield pa.record_batch(
            {"unit": nonzero_units, "expected": unit_counts[nonzero_units]}
        )

    partial_counts = token_counts.filter("trained > 0").mapInArrow(
        compute_expected_counts, "unit bigint, expected double"
    )
    smoothed_counts = np.exp(vocabulary.log_probabilities) * len(weights)
    for unit, expected_count in (
        partial_counts.groupBy("unit").sum("expected").collect()
    ):
        smoothed_counts[unit] += expected_count
    return np.log(smoothed_counts / smoothed_counts.sum())


def _score_tokens(
    token_counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> DataFrame:
    models = {"score": weights, "vocabulary_score": vocabulary.log_probabilities}

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk, lattice in _lattices(batches, vocabulary):
            for name, model in models.items():
                scores = lattice.log_likelihoods(model) / math.log(10)
                chunk = chunk.append_column(name, pa.array(scores))
            yield chunk

    schema = "token string, uses bigint, trained bigint, score double, vocabulary_score double"
    return token_counts.mapInArrow(score_partition, schema)


def _sum_over_tokens(
    docs: DataFrame, frequent_tokens: DataFrame, rare_tokens: DataFrame
) -> DataFrame:
    """Sum scores per row, using a broadcast lookup for frequent tokens and a join for rare ones."""
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(
        frequent_tokens.select("token", *SUM_COLUMNS).toArrow()
    )

    def sum_frequent_scores(batches: Batches) -> Iterator[pa.RecordBatch]:
        lookup_tokens = (
            broadcast_scores.value["token"].combine_chunks().cast(pa.string())
        )
        # Rare tokens get index -1, which selects the appended zero and leaves the sum unchanged.
        values = {
            name: np.append(broadcast_scores.value[name], 0) for name in SUM_COLUMNS
        }
        for chunk in chunk_batches(batches, max_bytes=TEXT_CHUNK_BYTES):
            unique_tokens, token_ids, row_ids = _tokenize(chunk["text"])
            lookup_ids = (
                pc.index_in(unique_tokens, lookup_tokens)
                .fill_null(-1)
                .to_numpy()[token_ids]
            )
            misses = np.flatnonzero(lookup_ids < 0)
            misses = misses[row_ids[misses].argsort(kind="stable")]
            offsets = (
                row_ids[misses].searchsorted(np.arange(len(chunk) + 1)).astype(np.int32)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": np.bincount(row_ids),
                    **{
                        name: np.bincount(row_ids, values[name][lookup_ids])
                        for name in SUM_COLUMNS
                    },
                    "rare": pa.ListArray.from_arrays(
                        offsets, unique_tokens.take(token_ids[misses])
                    ),
                }
            )

    base_schema = f"doc_id bigint, held_out boolean, n_tokens bigint, {SUM_SCHEMA}"
    schema = f"{base_schema}, rare array<string>"
    # Materialize so that the generated row IDs are stable.
    partial_sums = materialize(
        docs.mapInArrow(sum_frequent_scores, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("token"))
        .join(rare_tokens.select("token", *SUM_COLUMNS), "token")
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS])
    )
    return partial_sums.join(rare_sums, "row", "left").withColumns(
        {name: col(name) + zeroifnull(f"rare_{name}") for name in SUM_COLUMNS}
    )
