"""Detect each file's license from its own notice or the nearest ancestor license file."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    exists,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from headsign.llm.license_templates import PROPRIETARY, standard_templates
from headsign.llm.text import document_key, let, terms, text_of
from headsign.operators.skew import salted_join
from headsign.session import create_literal_df, materialize

MIN_SIMILARITY = 0.75
# A single rare term can dominate a short notice's score, and "mit" is also a German word.
MIN_SHARED_TERMS = 3
# Limit the number of template term weights because they are broadcast.
MAX_TEMPLATE_TERMS = 1_000_000

LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(md|rst|txt|lesser))?$"
)
# Consecutive lines that start with a comment marker from a common programming language.
COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
SENTENCE_END = r"\n|[.!?]\s"
PARAGRAPH_END = r"\n[ \t\r]*\n"
# Opening and closing delimiters of block comments and docstrings.
BLOCK_EDGE = r"/\*|\*/|<!--|-->|\"{3}|'{3}"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file, given ``doc_id``, ``repo``, ``path`` and ``text``.

    Returns ``doc_id``, ``repo``, ``path``, ``license``, cosine ``similarity``, the source path
    (``found_in``) and an ``inherited`` flag. A file's own notice takes precedence. Otherwise it
    inherits from the nearest recognized license file in its directory or an ancestor within the
    same repository. If there is none, ``license`` is null. Matches are ranked by similarity, with
    ties broken by name, but any license grant outranks "all rights reserved".

    Null text has no notice. A null path is treated as a file in the repository root, and rows with
    a null ``repo`` neither inherit nor propagate a license. Every input row produces a result,
    including rows with null or duplicate IDs.
    """
    segments = F.filter(
        split(text_of("path"), "/"), lambda segment: ~segment.isin("", ".")
    )
    directory = let(segments, lambda s: F.slice(s, 1, greatest(size(s) - 1, lit(0))))
    doc_id, text_hash = document_key()
    keyed_files = files.select(
        doc_id,
        col("repo").cast("string"),
        col("path").cast("string"),
        concat_ws("/", directory).alias("directory"),
        xxhash64("doc_id", "repo", "path").alias("place_hash"),
        text_hash,
        text_of().alias("text"),
    )
    key_cols = ["place_hash", "text_hash"]
    templates = standard_templates() if templates is None else templates
    _, vocabulary, _ = _template_vectors(files.sparkSession, templates)
    passages = keyed_files.select(*key_cols, _passages(vocabulary, min_similarity))
    matches = match_templates(passages, templates, min_similarity)
    best_matches = matches.groupBy(*key_cols).agg(F.min(_match_sort_key()).alias("own"))
    scanned = materialize(keyed_files.drop("text").join(best_matches, key_cols, "left"))

    repo_files = scanned.filter(isnotnull("repo"))
    dir_counts = materialize(repo_files.groupBy("repo", "directory").count())
    dir_licenses = _find_nearest_licenses(
        dir_counts, repo_files.filter(col("path").rlike(LICENSE_FILE))
    )
    joined = salted_join(
        scanned, dir_licenses, ["repo", "directory"], dir_counts, key_cols, "left"
    )
    # Headers often say "all rights reserved" while the license file contains the actual grant.
    prefer_inherited = col("own.reserved") & ~col("above.reserved")
    is_inherited = isnotnull("above") & (isnull("own") | prefer_inherited)
    resolved_match = when(is_inherited, col("above")).otherwise(col("own"))
    return joined.select(
        "doc_id",
        "repo",
        "path",
        resolved_match["license"].alias("license"),
        (-resolved_match["dissimilarity"]).alias("similarity"),
        when(is_inherited, col("file"))
        .when(isnotnull("own"), col("path"))
        .alias("found_in"),
        is_inherited.alias("inherited"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the ``license`` and cosine ``similarity`` of each template matching a ``passage``.

    Other columns are preserved. A match must also share at least three terms with its template.

    Terms are weighted by TF-IDF: the square root of the term count times its IDF across licenses.
    Out-of-vocabulary (OOV) terms get the highest IDF, so unrelated words lower the similarity. Two
    prefilters drop most passages before any shuffle, with no false negatives: the squared cosine
    cannot exceed the fraction of a passage's words in the template vocabulary, and a match must
    contain at least one prefilter term.
    """
    spark = passages.sparkSession
    vectors, idf, oov_idf = _template_vectors(spark, templates)
    weights = [
        (term, template_id, templates[template_id][0], weight)
        for template_id, vector in enumerate(vectors)
        for term, weight in vector.items()
    ]
    if len(weights) > MAX_TEMPLATE_TERMS:
        raise ValueError(f"The templates hold more than {MAX_TEMPLATE_TERMS} terms.")
    postings = create_literal_df(
        spark, weights, "term string, template int, license string, w double"
    )
    idf_lookup = create_literal_df(spark, idf.items(), "term string, rarity double")
    prefilter_terms = {
        term for vector in vectors for term in _prefilter_terms(vector, min_similarity)
    }

    def apply_prefilters(words: Column) -> Column:
        has_prefilter_term = exists(words, lambda word: word.isin(*prefilter_terms))
        return when(
            has_prefilter_term & _has_vocabulary_coverage(words, idf, min_similarity),
            words,
        )

    other_cols = [name for name in passages.columns if name != "passage"]
    weight = sqrt("count") * coalesce("rarity", lit(oov_idf))
    passage_vectors = (
        passages.withColumn("words", let(terms(col("passage")), apply_prefilters))
        .withColumn("passage", xxhash64("passage"))
        .select(
            *other_cols, "passage", posexplode_outer("words").alias("place", "term")
        )
        .filter(isnotnull("term"))
        .groupBy(*other_cols, "passage", "term")
        .agg(count_distinct("place").alias("count"))
        .join(broadcast(idf_lookup), "term", "left")
        .groupBy(*other_cols, "passage")
        .agg(
            sqrt(F.sum(weight * weight)).alias("norm"),
            collect_list(struct("term", weight.alias("weight"))).alias("vector"),
        )
    )
    cosine = F.sum(col("weight") * col("w") / col("norm"))
    return (
        passage_vectors.select(*other_cols, "passage", "norm", inline("vector"))
        .join(broadcast(postings), "term")
        .groupBy(*other_cols, "passage", "template", "license")
        .agg(F.round(cosine, 9).alias("similarity"), F.count("*").alias("shared"))
        .filter(
            (col("similarity") >= min_similarity) & (col("shared") >= MIN_SHARED_TERMS)
        )
        .select(*other_cols, "license", "similarity")
    )


def _has_vocabulary_coverage(
    words: Column, vocabulary: Collection[str], min_similarity: float
) -> Column:
    """Check whether the fraction of in-vocabulary words is high enough to allow a match."""
    known_words = F.filter(words, lambda word: word.isin(*vocabulary))
    return size(known_words) >= min_similarity**2 * size(words)


def _passages(vocabulary: Collection[str], min_similarity: float) -> Column:
    """Explode text into candidate passages: sentences, comments, paragraphs and the full text.

    A notice may also span paragraphs or adjoin other text without a delimiter, so consecutive
    lines that are blank or mostly in the template ``vocabulary`` also form a passage.
    """

    def mask_unrelated_line(line: Column) -> Column:
        has_coverage = let(
            terms(line),
            lambda words: _has_vocabulary_coverage(words, vocabulary, min_similarity),
        )
        return when(has_coverage, line).otherwise("\n")

    text = col("text")
    masked_text = array_join(transform(split(text, "\n"), mask_unrelated_line), " ")
    candidates = concat(
        split(text, SENTENCE_END),
        regexp_extract_all(text, lit(COMMENT_BLOCK), 0),
        split(text, BLOCK_EDGE),
        split(text, PARAGRAPH_END),
        split(masked_text, "\n"),
        array(text),
    )
    return explode(array_distinct(candidates)).alias("passage")


def _match_sort_key() -> Column:
    """Build a struct that sorts the best match first."""
    is_proprietary = (col("license") == PROPRIETARY).alias("reserved")
    return struct(
        is_proprietary, (-col("similarity")).alias("dissimilarity"), "license"
    )


def _find_nearest_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the match (``above``) and path (``file``) of each directory's nearest license file."""
    licenses = (
        license_files.filter(isnotnull("own"))
        .groupBy("repo", col("directory").alias("ancestor"))
        .agg(expr("min(struct(own AS above, path AS file)) AS grant"))
    )
    depth = regexp_count("directory", lit("[^/]+"))
    ancestors = directories.select(
        "repo", "directory", explode(sequence(lit(0), depth)).alias("depth")
    ).withColumn("ancestor", expr("substring_index(directory, '/', depth)"))
    descendant_counts = materialize(ancestors.groupBy("repo", "ancestor").count())
    return materialize(
        salted_join(
            ancestors,
            materialize(licenses),
            ["repo", "ancestor"],
            descendant_counts,
            ["directory"],
        )
        .groupBy("repo", "directory")
        .agg(max_by("grant", "depth").alias("grant"))
        .select("repo", "directory", "grant.*")
    )


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """Return L2-normalized template TF-IDF vectors, per-term IDF and the out-of-vocabulary IDF."""
    texts = create_literal_df(spark, templates, "license string, text string")
    tokenized = texts.select("license", terms(col("text"))).collect()
    n_licenses = len({license_id for license_id, _ in tokenized})
    doc_freq = Counter(
        term
        for _, term in {(name, term) for name, words in tokenized for term in words}
    )
    idf = {
        term: math.log((n_licenses + 1) / (n + 1)) + 1
        for term, n in sorted(doc_freq.items())
    }
    vectors = []
    for _, words in tokenized:
        vector = {
            term: math.sqrt(count) * idf[term] for term, count in Counter(words).items()
        }
        norm = math.hypot(*vector.values())
        vectors.append({term: weight / norm for term, weight in vector.items()})
    return vectors, idf, math.log(n_licenses + 1) + 1


def _prefilter_terms(vector: dict[str, float], min_similarity: float) -> list[str]:
    """Select a template's longest terms until the rest alone cannot reach ``min_similarity``."""
    selected_terms, remaining_sq_norm = [], 1.0
    for term in sorted(vector, key=lambda term: (-len(term), term)):
        if remaining_sq_norm >= min_similarity**2 - 1e-6:
            selected_terms.append(term)
            remaining_sq_norm -= vector[term] ** 2
    return selected_terms
