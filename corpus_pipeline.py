"""Five-stage pipeline from raw documents to training tokens, checkpointed to Parquet."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from headsign.files import Folder
from headsign.llm.decontamination import drop_contaminated
from headsign.llm.line_dedup import drop_repeated_lines
from headsign.llm.near_duplicates import drop_near_duplicates
from headsign.llm.piece_model import PieceModel
from headsign.llm.pieces import encode_pieces
from headsign.llm.quality import drop_low_quality
from headsign.llm.queries import PIECE_MODEL, quality_rules, read_table, tokenizer_file
from headsign.session import new_scratch_path, temporary_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, have null text or come from a low-quality host."""
    return drop_low_quality(docs, quality_rules(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    Documents that lose all their words are dropped. ``n_chars`` is recomputed. Null text stays
    null.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a passage from one. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, byte spans and decoded text. Null text yields no ids."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    encoded = encode_pieces(docs, model, round_trip=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to ``work_dir``.

    ``work_dir`` defaults to a new directory in the shared scratch location. Rerunning with the same
    ``work_dir`` resumes after the last completed stage; reusing it with different input files
    raises ``ValueError``. A stage's intermediate data is deleted once its output is written.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    work_folder = Folder(spark, work_dir)
    docs = read_table(spark, sf_dir)
    input_hash = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()
    if (
        not work_folder.claim("input", input_hash)
        and work_folder.read_text("input") != input_hash
    ):
        raise ValueError(f"{work_dir} holds the stages of other documents.")
    for name, stage in STAGES:
        if not work_folder.has(marker := f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with temporary_stages():
                stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            work_folder.claim(marker, attempt_dir)
        docs = spark.read.parquet(f"{work_dir}/{work_folder.read_text(marker)}")
    return docs
