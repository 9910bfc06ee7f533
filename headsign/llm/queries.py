"""Queries that run the operators on a data folder's text tables and reduce results to digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    zeroifnull,
)

from headsign.files import Folder
from headsign.llm.decontamination import flag_contaminated
from headsign.llm.insults import INSULTS, learn_insults
from headsign.llm.likelihood import score_documents
from headsign.llm.line_dedup import remove_lines, repeated_lines
from headsign.llm.near_duplicates import MinHash, group_near_duplicates
from headsign.llm.personal_data import KINDS, find_personal_data, spans_as_text
from headsign.llm.piece_model import PieceModel
from headsign.llm.pieces import encode_pieces
from headsign.llm.quality import QualityRules, evaluate_quality
from headsign.llm.text import text_of
from headsign.llm.token_store import write_token_store
from headsign.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from headsign.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_rules(docs: DataFrame, folder: str) -> QualityRules:
    """Return the default rules, adding insults learned from the ``labels`` table if it exists."""
    spark = docs.sparkSession
    if not Folder(spark, folder).has("labels.parquet"):
        return QualityRules()
    return QualityRules(
        insults=INSULTS + learn_insults(docs, read_table(spark, folder, "labels"))
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of its kept text."""
    docs = read_table(spark, folder)
    return remove_lines(docs, repeated_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_of()).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    groups = group_near_duplicates(read_table(spark, folder), MinHash(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log probability, holding 20% of documents out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    return score_documents(read_table(spark, folder), model, held_out)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL. URLs matched by a rule train the model that classifies the rest."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_model(apply_rules(pages, URL_RULES))
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and bytes spanned."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    return encode_pieces(read_table(spark, folder), model, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(concat_ws(",", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        zeroifnull(array_max("ends") - array_min("starts")).alias("spanned_bytes"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether it and its host pass."""
    docs = read_table(spark, folder)
    quality_df = evaluate_quality(docs, quality_rules(docs, folder))
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_passages"])
    )
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        *("host", "host_failure_rate", "host_blocked"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that are contaminated with a benchmark item."""
    return flag_contaminated(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a store, read them back via its index and checksum them."""
    docs = read_table(spark, folder)
    path = new_scratch_path(spark, "tokens")
    store = write_token_store(
        docs, path, tokenizer_file(WORD_TOKENIZER), END_ID, by_word=True
    )
    return store.read(docs, packed_as="<u4").select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all of its PII spans."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(plain_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *map(count_spans, KINDS),
        _sha256(spans_as_text(plain_spans)).alias("base_sha256"),
        spans_as_text(col("spans")).alias("spans"),
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
