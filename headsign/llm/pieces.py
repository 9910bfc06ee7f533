"""SentencePiece encoding with source byte offsets, and decoding."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from headsign.llm.piece_model import BYTE, PieceModel
from headsign.llm.tasks import map_texts


def encode_pieces(
    docs: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, and byte offsets ``starts`` and ``ends``.

    The text is normalised here to track source offsets, then tokenized by SentencePiece. The ids
    match SentencePiece's output for the original text, without BOS or EOS tokens. The spans are
    contiguous in the UTF-8 text. If a character produces several pieces, the last one spans it and
    the others have empty spans. ``round_trip`` adds a ``decoded`` column with the text decoded from
    the ids.

    Null text is treated as empty and has no pieces. Rows are encoded independently without a
    shuffle, so null and duplicate ids do not affect the result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.serialized)

    def init_task() -> Callable[[bytes], list]:
        local_model = PieceModel.parse(broadcast_model.value)
        encoder = SentencePieceProcessor(model_proto=local_model.without_normalizer())
        decoder = SentencePieceProcessor(model_proto=local_model.serialized)
        piece_lengths = np.where(
            local_model.kinds == BYTE, 1, list(map(len, local_model.pieces))
        )
        unk_id = encoder.unk_id()

        def encode(text: bytes) -> list:
            normalized, source_offsets = local_model.normalize(text)
            ids = encoder.encode_as_numpy(normalized)
            lengths = piece_lengths[ids]
            if unk_id in ids:
                pieces = encoder.encode_as_pieces(normalized.decode())
                lengths = np.array([len(piece.encode()) for piece in pieces])
            boundaries = source_offsets[np.append(0, lengths.cumsum())]
            decoded = [decoder.decode(ids) if len(ids) else ""] if round_trip else []
            return [ids, boundaries[:-1], boundaries[1:], *decoded]

        return encode

    schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        + ", decoded string" * round_trip
    )
    return map_texts(docs.select("doc_id", "text"), init_task, schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from ``ids``, skipping null tokens."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model.serialized)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=broadcast_model.value)
        for batch in batches:
            decoded = [decoder.decode(ids.as_py() or []) for ids in batch["ids"]]
            texts = pa.array(decoded, pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), array_compact("ids").alias("ids")
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, text string")
