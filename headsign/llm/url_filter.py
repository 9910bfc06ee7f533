"""Classify URLs as allowed or blocked using rules, falling back to gradient-boosted trees.

The model is trained on a bounded sample of labelled URLs and compiled to a single SQL expression,
so scoring any number of URLs is a scan with no shuffle and no Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from headsign.llm.text import ascii_lower, let, text_of
from headsign.session import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"
MAX_TRAINING_URLS = 50_000
# Host suffixes are built from the last one, two and three DNS labels.
SUFFIX_LABELS = (1, 2, 3)
# Minimum examples for a suffix to get its own block rate; also the smoothing pseudocount.
SUFFIX_EXAMPLES = 10


class Rule(NamedTuple):
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Counts per host suffix, the overall block rate, and the model as a column expression."""

    suffixes: DataFrame
    block_rate: float
    block_probability: Column


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties going to the first. If no rule matches, the URL is
    blocked when its predicted probability exceeds 0.5. URLs that are null or have no ``://`` get an
    empty host and path. Rows are classified independently, so null or duplicate ids have no effect.
    """
    featurized = _with_features(
        apply_rules(pages, rules), model.suffixes, model.block_rate
    )
    scored = featurized.withColumn("block_probability", model.block_probability)
    predicted = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", predicted).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and any matching ``rule`` and ``verdict``."""
    host, path = col("host"), col("path")
    cases = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        cases.append(when(matches, struct(*fields)))
    parsed = _with_url_parts(pages.select("page_id", "url"))
    return parsed.withColumns(
        {name: coalesce(*cases)[name] for name in ("rule", "verdict")}
    )


def train_url_model(
    labelled: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train the model on ``url`` and ``verdict`` columns, ignoring rows without a verdict.

    Samples at most ``max_urls`` distinct rows, taking the lowest URL hashes. Single-class input
    gives a model that always predicts that class; empty input gives one that allows everything.
    """
    examples = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        text_of("url").alias("url"),
        (col("verdict") == BLOCK).cast("double").alias("label"),
    )
    sample, metrics = materialize_measured(
        _with_url_parts(
            examples.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_urls)
        ),
        block_rate=zeroifnull(avg("label")),
    )
    block_rate = float(metrics["block_rate"])
    # There are at most three suffix hashes per ten examples, so this is small enough to broadcast.
    suffix_counts = materialize(
        sample.select(
            "label",
            explode(array(*map(_host_suffix_hash, SUFFIX_LABELS))).alias("suffix"),
        )
        .groupBy("suffix")
        .agg(count("*").alias("examples"), F.sum("label").alias("blocked"))
        .filter(col("examples") >= SUFFIX_EXAMPLES)
    )
    if block_rate in (0, 1):
        return UrlModel(suffix_counts, block_rate, lit(block_rate))

    featurized = _with_features(sample, suffix_counts, block_rate)
    feature_cols = [name for name in featurized.columns if name not in sample.columns]
    train_df = materialize(featurized.select("label", *feature_cols))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        train_df
    )
    model = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0).fit(
        assembled
    )
    return UrlModel(suffix_counts, block_rate, _as_expression(model, feature_cols))


def lexical_features() -> dict[str, Column]:
    """Return numeric lexical features of the ``url``, ``host`` and ``path`` columns."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": try_divide(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": try_divide(count_matches(host, "[0-9]"), F.length(host)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "parameters_with_value": count_matches(query, "=[^&]+"),
        "suffix_length": F.length(substring_index(host, ".", -1)),
    }


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url, pattern = text_of("url"), "://([^/?#]*)([^?#]*)"
    host, path = (regexp_extract(url, pattern, group) for group in (1, 2))
    return urls.withColumns({"url": url, "host": ascii_lower(host), "path": path})


def _with_features(
    parsed: DataFrame, suffix_counts: DataFrame, block_rate: float
) -> DataFrame:
    features = {
        name: zeroifnull(x).cast("double") for name, x in lexical_features().items()
    }
    featurized = parsed.withColumns(features)
    examples = zeroifnull("examples")
    blocked = zeroifnull("blocked")
    smoothed = (blocked + SUFFIX_EXAMPLES * block_rate) / (examples + SUFFIX_EXAMPLES)
    for labels in SUFFIX_LABELS:
        featurized = (
            featurized.withColumn("suffix", _host_suffix_hash(labels))
            .join(broadcast(suffix_counts), "suffix", "left")
            .withColumns(
                {f"suffix{labels}_rate": smoothed, f"suffix{labels}_examples": examples}
            )
            .drop(*suffix_counts.columns)
        )
    return featurized


def _host_suffix_hash(labels: int) -> Column:
    return xxhash64(lit(labels), substring_index("host", ".", -labels))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def compute_entropy(length: Column) -> Column:
        def entropy_term(character: Column) -> Column:
            probability = 1 - F.length(replace(text, character)) / length
            return let(probability, lambda p: zeroifnull(-p * log2(p)))

        terms = transform(array_distinct(split(text, "")), entropy_term)
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    return let(greatest(F.length(text), lit(1)), compute_entropy)


def _as_expression(
    model: GBTClassificationModel, feature_cols: Sequence[str]
) -> Column:
    """Compile the model to a probability column, with each tree as nested CASE expressions."""

    def subtree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
        feature_index, threshold, leaf_value = next(nodes)
        if leaf_value:
            return f"{leaf_value}D"
        condition = f"{feature_cols[int(feature_index)]} <= {threshold}D"
        return f"CASE WHEN {condition} THEN {subtree_to_sql(nodes)} ELSE {subtree_to_sql(nodes)} END"

    node_pattern = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
    margin = sum(
        weight * expr(subtree_to_sql(iter(node_pattern.findall(tree.toDebugString))))
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return 1 / (1 + exp(-2 * margin))
