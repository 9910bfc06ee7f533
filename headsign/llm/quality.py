"""Rule-based quality filtering for documents and their source hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from headsign.llm.insults import INSULTS, count_insults
from headsign.llm.text import KEY, WORD, document_key, let, text_of, windows, words
from headsign.operators.skew import salted_join
from headsign.session import materialize, materialize_measured

REPEAT_WINDOW = 8

# Bounds on the share of variance between documents that is attributed to their hosts.
MIN_HOST_EFFECT, MAX_HOST_EFFECT = 1e-6, 0.5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Percentages are relative to a document's words, lines or characters."""

    min_words: int = 20
    max_repeat_percent: float = 30
    max_duplicate_line_percent: float = 30
    max_symbols_per_100_words: float = 20
    max_capital_percent: float = 50
    max_insult_percent: float = 0.4
    # Single words only. ``learn_insults`` can learn more from labelled documents.
    insults: Sequence[str] = INSULTS
    # A host is blocked if its pass rate is below this fraction of the corpus pass rate.
    min_relative_pass_rate: float = 0.5

    def failed(self) -> Column:
        """Build ``failed_rules``, the names of the rules a :func:`measure_documents` row fails."""

        def exceeds(count_col: str, percent: float, total_col: str) -> Column:
            return 100 * col(count_col) > percent * col(total_col)

        def exceeds_with_multiple(
            count_col: str, percent: float, total_col: str
        ) -> Column:
            return (col(count_col) > 1) & exceeds(count_col, percent, total_col)

        failures = {
            "too_short": col("n_words") < self.min_words,
            "repeated_passages": exceeds(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
            "repeated_lines": exceeds_with_multiple(
                "n_dup_lines", self.max_duplicate_line_percent, "n_lines"
            ),
            "symbols": exceeds("n_symbols", self.max_symbols_per_100_words, "n_words"),
            "shouting": exceeds("n_capitals", self.max_capital_percent, "word_chars"),
            "insults": exceeds_with_multiple(
                "n_insults", self.max_insult_percent, "n_words"
            ),
        }
        failed_names = [
            when(condition, lit(name)) for name, condition in failures.items()
        ]
        return array_compact(array(*failed_names)).alias("failed_rules")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate text and host quality for each row of ``doc_id``, ``text`` and ``source``.

    Returns the columns of :func:`measure_documents` plus ``failed_rules``, ``host_failure_rate``,
    ``host_blocked`` and ``kept``. A document is kept if it passes every rule and its host is not
    blocked. Text is read once and never shuffled.

    Null text is treated as empty, so it fails as too short. A document without a source has no host
    and is evaluated on its text alone. Every row is counted and returned, even with a null or
    duplicate id.
    """
    metrics_df = materialize(
        measure_documents(docs, rules.insults).select("*", rules.failed())
    )
    hosts = evaluate_hosts(metrics_df, rules.min_relative_pass_rate)
    host_status = hosts.select("host", "host_failure_rate", "host_blocked")
    host_sizes = hosts.select("host", "n_documents")
    joined_df = salted_join(metrics_df, host_status, ["host"], host_sizes, KEY, "left")
    is_blocked = coalesce("host_blocked", lit(False))
    return joined_df.select(
        *metrics_df.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        ((size("failed_rules") == 0) & ~is_blocked).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` marks as ``kept``.

    Passing rows are materialised as their metrics are computed, which avoids joining the results
    back by id. Their text is shuffled only if there are too many blocked hosts to broadcast.
    """
    metrics_df = measure_documents(docs, rules.insults, [struct("*").alias("row")])
    row_if_passed = when(size("failed_rules") == 0, col("row"))
    results = materialize(
        metrics_df.select(*KEY, "host", rules.failed(), "row").withColumn(
            "row", row_if_passed
        )
    )
    hosts = evaluate_hosts(results, rules.min_relative_pass_rate)
    blocked_hosts = materialize(hosts.filter("host_blocked").select("host"))
    passed = results.filter(size("failed_rules") == 0)
    sizes = hosts.select("host", "n_documents")
    return salted_join(passed, blocked_hosts, ["host"], sizes, KEY, "left_anti").select(
        "row.*"
    )


def evaluate_hosts(metrics_df: DataFrame, min_relative_pass_rate: float) -> DataFrame:
    """Return each ``host`` with its counts, smoothed ``host_failure_rate`` and ``host_blocked``.

    The rate is the posterior mean under a beta prior fitted to all hosts, so small hosts shrink
    towards the corpus rate and large hosts stay near their observed rate. Documents without a host
    are counted in a separate row whose rate and ``host_blocked`` are null.
    """
    n_documents, n_failed = (
        when(isnotnull("host"), col(name).cast("double"))
        for name in ("n_documents", "n_failed")
    )
    hosts, moments = materialize_measured(
        metrics_df.groupBy("host").agg(
            count("*").alias("n_documents"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        ),
        hosts=count("host"),
        documents=F.sum(n_documents),
        failures=F.sum(n_failed),
        squared_sizes=F.sum(n_documents * n_documents),
        squared_rates=F.sum(n_failed * n_failed / n_documents),
    )
    mean, prior_strength = fit_beta_prior(**moments)
    rate = (n_failed + mean * prior_strength) / (n_documents + prior_strength)
    return hosts.withColumns(
        {
            "host_failure_rate": rate,
            "host_blocked": 1 - rate < min_relative_pass_rate * (1 - mean),
        }
    )


def fit_beta_prior(
    hosts: int,
    documents: float,
    failures: float,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta prior to host failure rates and return its mean and effective sample size.

    Uses the method of moments of Kleinman, "Proportions with Extraneous Variance" (1973), with
    hosts weighted by size. If hosts differ no more than by chance, the prior is very strong.
    """
    if not hosts:
        return 0.0, 1.0
    mean = failures / documents
    variance = mean * (1 - mean)
    excess_variation = squared_rates - documents * mean**2 - variance * (hosts - 1)
    max_excess = variance * (documents - squared_sizes / documents - (hosts - 1))
    host_effect = excess_variation / max_excess if max_excess > 0 else 0
    return mean, 1 / min(max(host_effect, MIN_HOST_EFFECT), MAX_HOST_EFFECT) - 1


def measure_documents(
    docs: DataFrame,
    insults: Sequence[str] = INSULTS,
    passthrough_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return each document's key, ``host``, ``passthrough_cols`` and quality metrics.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by 8-grams that occur more than once.
    """
    text = text_of()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized_df = docs.select(
        *document_key(),
        extract_host(text_of("source")).alias("host"),
        *passthrough_cols,
        text.alias("text"),
        words(text).alias("words"),
        lines.alias("lines"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(
            windows(col("words"), REPEAT_WINDOW, xxhash64), _count_repeated_words
        ),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_insults": count_insults(col("text"), insults),
    }
    metric_cols = [
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    ]
    return tokenized_df.select("*", *metric_cols).drop("text", "words", "lines")


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, without ``www.`` or the port."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(source), pattern, 1), lit(""))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words in windows with a duplicate hash. Most texts have none and skip the sort."""
    indexed = transform(
        hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )

    def find_dup_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            previous = get(sorted_windows, index - 1)
            following = get(sorted_windows, index + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_words(starts: Column) -> Column:
        def clipped_width(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, clipped_width), lit(0), lambda acc, x: acc + x
        )

    no_dups = size(array_distinct(hashes)) == size(hashes)
    return when(no_dups, 0).otherwise(
        let(let(sort_array(indexed), find_dup_starts), count_words)
    )
