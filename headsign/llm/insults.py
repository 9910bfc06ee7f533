"""The word list for the insult quality rule, and functions to extend it from labelled texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    min_by,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from headsign.llm.text import terms, text_of, windows
from headsign.session import materialize, materialize_measured

# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumb",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

MAX_EXAMPLES = 10_000
MAX_LEARNED_WORDS = 2_000
MAX_WORD_LENGTH = 64
# An insult must make a text more likely toxic than not, and raise the odds by at least this factor.
MIN_ODDS_RATIO = 5
# The z-score a word must exceed to count as an insult, matching a 99% confidence interval.
CONFIDENCE_Z_SCORE = 2.58
# Examples are near duplicates if they share one of their smallest word shingle hashes.
COPY_WINDOW, COPY_HASHES = 8, 8


def count_insults(text: Column, insults: Sequence[str]) -> Column:
    """Count the terms in ``text`` that match a single word in ``insults``, with an optional "s".

    Matching is case-insensitive and takes one lookup per term, regardless of list length.
    """
    forms = sorted({word.lower() + suffix for word in insults for suffix in ("", "s")})
    return (
        size(F.filter(terms(text), lambda term: term.isin(forms))) if forms else lit(0)
    )


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_words: int = MAX_LEARNED_WORDS,
) -> tuple[str, ...]:
    """Return up to ``max_words`` words in any language that predict toxicity, by falling z-score.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_examples`` labelled documents
    are sampled, by smallest id hash. Exact and near duplicates count once; otherwise every word in
    a heavily duplicated toxic text would be classified as an insult.

    Labels with a null or no matching document are ignored, and an id with conflicting labels is
    treated as toxic. If documents share an id, the text that sorts first is used. The result is
    empty unless both classes have examples.
    """
    doc_words = _deduplicate_examples(_examples(docs, labels, max_examples)).select(
        "toxic", explode("words").alias("word")
    )
    word_counts, totals = materialize_measured(
        doc_words.filter(length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(count("*").alias("texts"), count_if("toxic").alias("toxic")),
        toxic=F.sum("toxic"),
        clean=F.sum(col("texts") - col("toxic")),
    )
    if not (totals["toxic"] and totals["clean"]):
        return ()
    min_odds = max(MIN_ODDS_RATIO * totals["toxic"] / totals["clean"], 1)
    min_rate = min_odds / (1 + min_odds)
    num_docs = col("texts")
    z_score = (col("toxic") - num_docs * min_rate) / sqrt(
        num_docs * min_rate * (1 - min_rate)
    )
    ranked_words = word_counts.filter(z_score > CONFIDENCE_Z_SCORE).orderBy(
        z_score.desc(), "word"
    )
    return tuple(row["word"] for row in ranked_words.take(max_words))


def _examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id``, ``toxic``, distinct ``words`` and ``hashes``.

    ``hashes`` holds the document's smallest shingle hashes.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    sampled_labels = (
        labels.select(doc_id, col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_docs = (
        docs.select(doc_id, "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(terms(F.min(text_of())).alias("terms"))
    )
    hashes = sort_array(array_distinct(windows(col("terms"), COPY_WINDOW, xxhash64)))
    return materialize(
        labelled_docs.select(
            "doc_id",
            "toxic",
            array_distinct("terms").alias("words"),
            F.slice(hashes, 1, COPY_HASHES).alias("hashes"),
        )
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep the examples that have the smallest ``doc_id`` for every one of their hashes."""
    canonical_ids = (
        examples.select(
            "doc_id", size("hashes").alias("size"), explode("hashes").alias("hash")
        )
        .groupBy("hash")
        .agg(F.min("doc_id").alias("doc_id"), min_by("size", "doc_id").alias("size"))
        .groupBy("doc_id", "size")
        .count()
        .filter("count = size")
        .select("doc_id")
    )
    return examples.join(broadcast(canonical_ids), "doc_id", "left_semi")
