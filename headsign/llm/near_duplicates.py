"""Cluster near-duplicates with b-bit MinHash (Li and Koenig, "b-Bit Minwise Hashing", WWW 2010).

Documents with identical shingle sets are deduplicated first. The rest are assigned to
locality-sensitive hashing (LSH) buckets, one per band of MinHash values. Candidate pairs within a
bucket are filtered by the similarity estimated from their b-bit signatures, and only pairs that
pass are verified against their full shingle sets. Buckets too large for pairwise comparison are not
truncated: their members go through the exact similarity search in :mod:`headsign.llm.crowds`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    isnotnull,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)

from headsign.llm.crowds import link_similar_sets
from headsign.llm.screening import drop_documents, might_be_in
from headsign.llm.tasks import map_texts
from headsign.llm.text import document_key
from headsign.operators.graph import connected_components
from headsign.operators.skew import salted_join
from headsign.session import materialize

SHINGLES_PER_STEP = 1024
# Prune pairs whose estimated similarity is more than this many standard errors below the threshold.
STANDARD_ERRORS = 5
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. With the defaults, banding misses 3 in 1M pairs at similarity 0.8."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    rows: int = 6
    bits: int = 4
    max_bucket: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8.")

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a text.

        A text shorter than ``shingle_words`` forms a single shingle, unless it has no words.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - max(width - 1, 0), np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ (hashes >> np.uint64(29))
            ) * HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]).view(
            np.int64
        )

    def sketcher(self) -> Callable[[bytes], tuple]:
        """Build a function mapping text to its shingle count, fingerprint, signature and buckets."""
        rng = np.random.RandomState(self.seed)
        multipliers, offsets = rng.randint(
            2**32, size=(2, self.hashes), dtype=np.uint32
        )
        multipliers |= 1
        band_multipliers = (
            rng.randint(2**64, size=(self.bands, self.rows), dtype=np.uint64) | 1
        )

        def compute_sketch(text: bytes) -> tuple:
            shingles = self.shingles(text)
            if not len(shingles):
                return 0, None, None, None
            values = shingles.astype(np.uint32)[:, None]
            min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
            for start in range(0, len(values), SHINGLES_PER_STEP):
                permuted = values[start : start + SHINGLES_PER_STEP] * multipliers
                permuted += offsets
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            buckets = (
                min_hashes.reshape(band_multipliers.shape) * band_multipliers
            ).sum(axis=1)
            fingerprint = xxhash.xxh3_128_digest(shingles)
            return (
                len(shingles),
                fingerprint,
                self._pack(min_hashes),
                buckets.view(np.int64),
            )

        return compute_sketch

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two packed signatures.

        Corrects for chance collisions: distinct MinHash values have the same low bits with
        probability ``1 / 2**bits``.
        """
        low_bit_mask = lit(int(np.array(self._lowest_bits(), np.uint64).view(np.int64)))

        def count_mismatches(a: Column, b: Column) -> Column:
            diff_bits = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
            return bit_count(diff_bits.bitwiseAND(low_bit_mask))

        mismatch_counts = zip_with(left, right, count_mismatches)
        n_mismatches = aggregate(
            mismatch_counts, lit(0), lambda acc, count: acc + count
        )
        return 1 - n_mismatches / self.hashes / (1 - 2.0**-self.bits)

    def least_estimate(self) -> float:
        """Return the lower confidence bound on the estimate for a pair at the threshold."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return self.threshold - STANDARD_ERRORS * std_error

    def _lowest_bits(self) -> int:
        return sum(1 << shift for shift in range(0, 64, self.bits))

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = np.zeros(
            math.ceil(self.hashes / len(shifts)) * len(shifts), np.uint64
        )
        # A product's low bits depend only on its operands' low bits, so XOR in the high half.
        low_bits[: self.hashes] = (min_hashes ^ (min_hashes >> 16)) & (2**self.bits - 1)
        return (low_bits.reshape(-1, len(shifts)) << shifts).sum(axis=1).view(np.int64)


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's document key, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their word shingles meets the threshold.
    ``component_id`` is the smallest ID in the connected component, and that document is kept.
    Text is ASCII-lowercased and split into words on ASCII whitespace.

    Null or blank text is never linked. Rows sharing an ID each get a result, and are verified
    against other documents using their lexicographically smallest text. A row with a null ID joins
    the component of a document with identical shingles, if there is one. Otherwise it is kept with
    a null ``component_id``.
    """
    sketches = materialize(sketch_documents(docs, minhash))
    unique_sketches = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *[first(name).alias(name) for name in ("signature", "buckets")],
        )
    )
    components = _with_smallest_node(
        connected_components(_find_verified_links(docs, unique_sketches, minhash))
    )
    clusters = materialize(
        unique_sketches.join(components, "node", "left")
        .filter("copies > 1 OR smallest IS NOT NULL")
        .select("fingerprint", coalesce("smallest", "node").alias("smallest"), "copies")
    )
    fingerprints = sketches.select("doc_id", "text_hash", "n_shingles", "fingerprint")
    # Blank texts have no fingerprint. Fall back to the ID so that null does not become a hot key.
    fingerprints = fingerprints.withColumn(
        "fingerprint", coalesce("fingerprint", unhex(F.hex("doc_id")))
    )
    component_id = coalesce("smallest", "doc_id")
    return salted_join(
        fingerprints, clusters, ["fingerprint"], clusters, ["doc_id"], "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as ``kept``."""
    return drop_documents(
        docs, group_near_duplicates(docs, minhash).filter(~col("kept"))
    )


def sketch_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``fingerprint``, ``signature`` and LSH ``buckets``."""
    return map_texts(
        docs.select(*document_key(), "text"),
        minhash.sketcher,
        "n_shingles bigint, fingerprint binary, signature array<bigint>, buckets array<bigint>",
    )


def _find_verified_links(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified edges to connect all similar shingle sets that share an LSH bucket."""
    node_buckets = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = materialize(
        salted_join(node_buckets, bucket_sizes, ["bucket"], bucket_sizes, ["node"])
    )
    is_hot_bucket = col("count") > minhash.max_bucket
    hot_bucket_nodes = materialize(
        members.filter(is_hot_bucket).select("node").distinct()
    )

    candidates = materialize(
        _candidate_pairs(
            members.filter(~is_hot_bucket), hot_bucket_nodes, sketches, minhash
        )
    )
    nodes_to_verify = candidates.select(
        explode(array("source", "target")).alias("node")
    ).union(hot_bucket_nodes)
    shingle_sets = materialize(_shingle_sets(docs, nodes_to_verify, minhash))
    intersection_size = size(array_intersect("a", "b"))
    size_sum = size("a").cast("bigint") + size("b")
    numerator, denominator = minhash.threshold.as_integer_ratio()
    verified_pairs = (
        candidates.join(shingle_sets.toDF("source", "a"), "source")
        .join(shingle_sets.toDF("target", "b"), "target")
        .filter(
            intersection_size.cast("bigint") * (numerator + denominator)
            >= size_sum * numerator
        )
    )
    hot_bucket_edges = link_similar_sets(
        shingle_sets.join(hot_bucket_nodes, "node", "left_semi"), minhash.threshold
    )
    return verified_pairs.select("source", "target").union(hot_bucket_edges)


def _candidate_pairs(
    members: DataFrame,
    hot_bucket_nodes: DataFrame,
    sketches: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return pairs from small buckets whose estimated similarity meets the lower bound.

    Pairs with both nodes in oversized buckets are skipped because the exact search covers them.
    """
    buckets = members.groupBy("bucket").agg(
        sort_array(collect_set("node")).alias("nodes")
    )
    pairs = (
        buckets.select("nodes", posexplode("nodes").alias("place", "target"))
        .select(explode(F.slice("nodes", 1, col("place"))).alias("source"), "target")
        .distinct()
    )
    node_attrs = sketches.join(
        hot_bucket_nodes.withColumn("crowded", lit(True)), "node", "left"
    ).select("node", struct("signature", isnotnull("crowded").alias("crowded")))
    estimate = minhash.estimate(col("a.signature"), col("b.signature"))
    return (
        pairs.join(node_attrs.toDF("source", "a"), "source")
        .join(node_attrs.toDF("target", "b"), "target")
        .filter(
            ~(col("a.crowded") & col("b.crowded"))
            & (estimate >= minhash.least_estimate())
        )
        .select("source", "target")
    )


def _shingle_sets(docs: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Recompute shingle sets for ``nodes``, which is cheaper than storing every document's set."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("node"), col("text").cast("string")
    )
    node_texts = (
        texts.filter(might_be_in(col("node"), nodes))
        .join(nodes, "node", "left_semi")
        .groupBy("node")
        .agg(F.min("text").alias("text"))
    )
    return map_texts(
        node_texts, lambda: lambda text: [minhash.shingles(text)], "items array<bigint>"
    )


def _with_smallest_node(components: DataFrame) -> DataFrame:
    component_stats = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("nodes")
        )
    )
    labeled = salted_join(
        components, component_stats, ["component"], component_stats, ["node"]
    )
    return labeled.select("node", "smallest")
