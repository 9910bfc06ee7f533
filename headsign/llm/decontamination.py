"""Detect benchmark items in documents, even when the documents are much longer than the items.

The *containment* of an item is the fraction of its word shingles found in a document. As in Zhu,
Nargesian, Pu and Miller, "LSH Ensemble" (VLDB 2016), the indexed sets are partitioned by size, and
the MinHash sketches of a partition are tuned to its upper bound.

An item's sketch keeps its smallest shingle hashes, more than a contained item in its partition can
be missing. A document's sketch keeps all its hashes up to the maximum hash of the partitions it is
large enough to contain, so it grows with the document. Together, these guarantee no false
negatives.

A long excerpt also leaks an item, and line deduplication leaves such excerpts behind. The whole
item and each of its overlapping *passages* are therefore *units*, sketched and matched alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    floor,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from headsign.llm.screening import drop_documents, might_be_in
from headsign.llm.text import (
    KEY,
    document_key,
    join_on_key,
    let,
    terms,
    text_of,
    windows,
)
from headsign.operators.skew import salted_join
from headsign.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = Fraction(4, 5)
PASSAGE_WORDS = 13
# Sketch hashes beyond the required minimum. Each adds one to the hits a candidate must have.
EXTRA_MINIMA = 1
# A shingle that appears in more items than this is treated as boilerplate.
MAX_ITEMS_PER_HASH = 8


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: Fraction = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return the document key, ``item_id`` and exact ``containment`` of each document-item match.

    A document matches if it contains at least ``threshold`` of the shingles of the whole item, or
    of any ``passage_words`` consecutive words in it. ``containment`` is always for the whole item.

    ``items`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits. An
    item shorter than a shingle is treated as a single shingle, and matches any document with those
    words in sequence. Text that is null or has no words matches nothing.
    Duplicate rows on either side produce one pair, and a null id is treated like any other id.
    """
    numerator, denominator = threshold.as_integer_ratio()
    passage_shingles = max(passage_words - shingle_words + 1, 1)
    shingled_items = materialize(
        items.select("item_id", text_of().alias("text"))
        .distinct()
        .select(
            xxhash64("item_id", "text").alias("item"),
            "item_id",
            least(F.size(terms(text_of())), lit(shingle_words)).alias("width"),
            _shingles([shingle_words], _phrase).alias("item_shingles"),
            _shingles([shingle_words], xxhash64).alias("hashes"),
        )
    )
    index = materialize(index_items(shingled_items, threshold, passage_shingles))

    # Each width costs another pass over a document's words, so probe only the widths items use.
    width_rows = shingled_items.filter("width > 0").select("width").distinct().collect()
    widths = sorted(width for (width,) in width_rows) or [shingle_words]
    shingles = _shingles(widths, _phrase)
    hashes = _shingles(widths, xxhash64)
    candidates = materialize(
        _candidates(docs.select(*document_key(), "text"), hashes, index)
    )
    candidate_counts = materialize(candidates.groupBy("item").count())
    full_items = shingled_items.select("item", "item_id", "item_shingles")
    candidate_items = salted_join(
        candidates, full_items, ["item"], candidate_counts, KEY
    )
    candidate_shingles = candidate_items.select(
        *KEY, "item", "item_id", posexplode("item_shingles").alias("place", "shingle")
    )
    # Scan each document once for all its candidates, even if it contains the whole benchmark.
    shingles_by_doc = candidate_shingles.groupBy(*KEY).agg(
        collect_set("shingle").alias("wanted")
    )
    candidate_docs = docs.select("doc_id", "text").filter(
        might_be_in(col("doc_id"), candidates.select("doc_id"))
    )
    matches = join_on_key(candidate_docs, shingles_by_doc, "inner").select(
        struct("found.doc_id", "found.text_hash").alias("document"),
        explode(array_intersect(shingles, "wanted")).alias("shingle"),
    )

    def count_matched_and_total(entries: Column) -> tuple[Column, Column]:
        matched = F.filter(entries, lambda entry: entry["held"])
        return tuple(
            F.size(array_distinct(arr["shingle"])).cast("bigint")
            for arr in (matched, entries)
        )

    def is_contained(entries: Column) -> Column:
        matched, total = count_matched_and_total(entries)
        return matched * denominator >= total * numerator

    entries = col("marks")
    has_passage = array_contains(windows(entries, passage_shingles, is_contained), True)
    # Wrap the join key in a struct so that null ids compare equal.
    return (
        candidate_shingles.withColumn("document", struct(*KEY))
        .join(
            matches.distinct().withColumn("held", lit(True)),
            ["document", "shingle"],
            "left",
        )
        .groupBy(*KEY, "item", "item_id")
        .agg(
            sort_array(collect_list(struct("place", "shingle", "held"))).alias("marks")
        )
        .filter(is_contained(entries) | has_passage)
        .select(
            *KEY,
            "item_id",
            try_divide(*count_matched_and_total(entries)).alias("containment"),
        )
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: Fraction = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and containment.

    ``containment`` is the maximum reported by :func:`find_leaks`, or 0 for a clean document.
    """
    leaks = materialize(
        find_leaks(docs, items, threshold, shingle_words, passage_words)
        .groupBy(*KEY)
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    keys = docs.select(*document_key())
    join_condition = keys["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        keys["text_hash"] == leaks["text_hash"]
    )
    return keys.join(leaks, join_condition, "left").select(
        keys["doc_id"],
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("containment").alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: Fraction = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a benchmark item."""
    return drop_documents(
        docs, find_leaks(docs, items, threshold, shingle_words, passage_words)
    )


def index_items(
    items: DataFrame, threshold: Fraction, passage_shingles: int | None = None
) -> DataFrame:
    """Build a sketch index from ``item`` and ``hashes``, with one row per ``unit`` and ``hash``.

    The units are the whole item and, if set, each sliding window of ``passage_shingles`` hashes.
    Each row also has its unit's size ``partition``, the minimum overlap that counts as a leak
    (``least_overlap``), and the sketch hits that overlap guarantees (``least_hits``). Any choice of
    hashes is correct, so boilerplate hashes shared by many items are ranked last: they would pair
    all those items with every document that uses the phrase.
    """

    def rank_hashes(entries: Column) -> Column:
        return array_distinct(sort_array(entries)["hash"])

    item_hashes = items.select("item", posexplode("hashes").alias("place", "hash"))
    distinct_item_hashes = items.select(explode(array_distinct("hashes")).alias("hash"))
    boilerplate = materialize(
        distinct_item_hashes.groupBy("hash")
        .count()
        .filter(col("count") > MAX_ITEMS_PER_HASH)
    )
    sort_key = struct(zeroifnull("count").alias("items"), "hash").alias("preference")
    units = array(rank_hashes(col("run")))
    if passage_shingles:
        units = concat(units, windows(col("run"), passage_shingles, rank_hashes))
    ranked = (
        salted_join(item_hashes, boilerplate, ["hash"], boilerplate, ["item"], "left")
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("place", sort_key)))["preference"].alias(
                "run"
            )
        )
        .select("item", posexplode(units).alias("unit", "ranked"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    size = F.size("ranked").cast("bigint")
    partition = length(F.bin(size))
    max_missing = floor(F.pow(2, partition) * (denominator - numerator) / denominator)
    sketch_size = least(size, max_missing + 1 + EXTRA_MINIMA)
    min_overlap = ceil(size * numerator / denominator)
    return ranked.select(
        "item",
        "unit",
        partition.alias("partition"),
        min_overlap.alias("least_overlap"),
        (sketch_size - (size - min_overlap)).alias("least_hits"),
        explode(F.slice("ranked", 1, sketch_size.cast("int"))).alias("hash"),
    )


def _shingles(widths: Sequence[int], digest: Callable[[Column], Column]) -> Column:
    """Apply ``digest`` to each shingle of ``text`` in order, concatenating across widths."""
    return let(
        terms(text_of()),
        lambda words: concat(*(windows(words, n, digest) for n in widths)),
    )


def _phrase(words: Column) -> Column:
    return concat_ws(" ", words)


def _candidates(docs: DataFrame, hashes: Column, index: DataFrame) -> DataFrame:
    """Return the document key and ``item`` pairs whose sketches share enough hashes of a unit."""
    # Partition bounds double in size, so at most 32 rows are collected.
    partitions = (
        index.groupBy("partition").agg(F.min("least_overlap"), F.max("hash")).collect()
    )

    def sketch_document(doc_hashes: Column) -> Column:
        limits = [
            when(F.size(doc_hashes) >= min_overlap, lit(max_hash))
            for _, min_overlap, max_hash in partitions
        ]
        cutoff = array_max(array(*limits).cast("array<bigint>"))
        return let(
            cutoff,
            lambda max_hash: F.filter(doc_hashes, lambda value: value <= max_hash),
        )

    sketches = docs.select(
        *KEY, let(array_distinct(hashes), sketch_document).alias("minima")
    )
    probes = sketches.select(*KEY, explode_outer("minima").alias("hash"))
    return (
        probes.filter(might_be_in(col("hash"), index.select("hash")))
        .join(index.select("hash", "item", "unit", "least_hits"), "hash")
        .groupBy(*KEY, "item", "unit", "least_hits")
        .count()
        .filter("count >= least_hits")
        .select(*KEY, "item")
        .distinct()
    )
