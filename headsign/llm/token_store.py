"""Token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

* ``shard-*.ids``: raw little-endian token ids, with documents in ascending ``doc_id`` order;
* ``index-*.npz``: one index partition, with a minimal perfect hash over its keys. Each slot holds
  a key's fingerprint and the shard, offset and length of its document;
* ``manifest.json``: the token id dtype and the committed shard and index files. It is written last.

Each task attempt writes to a unique file name and Spark reports one attempt per task, so files from
failed or speculative attempts never enter the manifest. Any ``pyarrow.fs`` filesystem is supported.
"""

from __future__ import annotations

import io
import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, octet_length, pmod, zeroifnull
from tokenizers import Tokenizer

from headsign.llm.perfect_hash import PerfectHash, hash_keys
from headsign.llm.plain_words import PlainWords
from headsign.llm.tasks import chunk_batches, slices_by_size, with_valid_text
from headsign.session import materialize

MANIFEST = "manifest.json"
SHARD_TEXT_BYTES = 2**27
KEYS_PER_PART = 2**17
TEXT_CHUNK_BYTES = 2**21
IDS_PER_BATCH = 2**20
MAX_CACHE_BYTES = 40 * 2**20
ENCODE_BYTES = 2**14
MAX_OPEN_PARTS = 16
SLOT = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")]
)

Batches = Iterable[pa.RecordBatch]


class TokenStore:
    """Token store reader, supporting point lookups without Spark and bulk reads with Spark."""

    def __init__(self, path: str):
        self.path = _absolute(path)
        manifest = json.loads(_read_file(self.path, MANIFEST))
        self.id_type = np.dtype(manifest["id_type"])
        self.parts = manifest["parts"]
        self.shards = {entry["shard"]: entry["file"] for entry in manifest["shards"]}
        shard_sizes = [entry["ids"] for entry in manifest["shards"]]
        self.starts = dict(zip(self.shards, accumulate(shard_sizes, initial=0)))
        self._open_parts: dict[int, tuple[PerfectHash, np.ndarray]] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        _, shard, offset, length = self.locate(np.array([doc_id], np.int64))[0].tolist()
        if not length:
            return None
        with _open_file(self.path, self.shards[shard]) as file:
            return self._read_ids(file, offset, length)

    def locate(self, doc_ids: np.ndarray) -> np.ndarray:
        """Look up the index entry for each key. Missing keys get an empty entry of length 0."""
        entries = np.zeros(len(doc_ids), SLOT)
        fingerprints = _fingerprints(doc_ids)
        parts = fingerprints % len(self.parts)
        for part in np.unique(parts).tolist():
            if self.parts[part]:
                perfect_hash, slots = self._part(part)
                key_indices = np.flatnonzero(parts == part)
                candidates = slots[perfect_hash.slots(fingerprints[key_indices])]
                is_match = candidates["fingerprint"] == fingerprints[key_indices]
                entries[key_indices[is_match]] = candidates[is_match]
        return entries

    def read(self, keys: DataFrame, packed_as: str | None = None) -> DataFrame:
        """Return the global token offset ``start``, ``n_tokens`` and ``ids`` per ``doc_id`` row.

        ``ids`` is an array, or packed bytes if ``packed_as`` is a numpy dtype such as ``"<u4"``.
        Null keys and keys that are not in the store are dropped.
        """
        ids_type = pa.binary() if packed_as else pa.list_(pa.int32())

        def add_index_part(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = _fingerprints(batch["doc_id"].to_numpy()) % len(self.parts)
                yield batch.append_column("part", pa.array(parts))

        def locate_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = self.locate(batch["doc_id"].to_numpy())
                locations = {
                    name: slots[name].copy() for name in ("shard", "offset", "length")
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations})

        def fetch_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch["shard"].unique().to_pylist():
                    shard_entries = batch.filter(pc.equal(batch["shard"], shard))
                    lengths = shard_entries["length"].to_numpy()
                    with _open_file(self.path, self.shards[shard]) as file:
                        for chunk in slices_by_size(
                            shard_entries, lengths, IDS_PER_BATCH
                        ):
                            yield read_chunk(chunk, file, self.starts[shard])

        def read_chunk(
            chunk: pa.RecordBatch, file: pa.NativeFile, start: int
        ) -> pa.RecordBatch:
            offsets = chunk["offset"].to_numpy()
            lengths = chunk["length"].to_numpy()
            values = []
            for offset, length in zip(offsets.tolist(), lengths.tolist()):
                ids = self._read_ids(file, offset, length)
                values.append(
                    ids.astype(packed_as).tobytes() if packed_as else ids.astype("i4")
                )
            columns = [
                chunk["doc_id"],
                offsets + start,
                lengths,
                pa.array(values, ids_type),
            ]
            return pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "ids"]
            )

        offset_bucket = floor(col("offset") / IDS_PER_BATCH)
        # Partition for locality: tasks load few index parts, then adjacent documents in few shards.
        return (
            keys.select(col("doc_id").cast("bigint"))
            .filter("doc_id IS NOT NULL")
            .mapInArrow(add_index_part, "doc_id bigint, part bigint")
            .repartition(len(self.parts), "part")
            .sortWithinPartitions("part")
            .mapInArrow(
                locate_documents,
                "doc_id bigint, shard int, offset bigint, length bigint",
            )
            .filter("length > 0")
            .repartition(2 * len(self.shards) + 1, "shard", offset_bucket)
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                fetch_tokens,
                "doc_id bigint, start bigint, n_tokens bigint, "
                f"ids {'binary' if packed_as else 'array<int>'}",
            )
        )

    def _part(self, part: int) -> tuple[PerfectHash, np.ndarray]:
        if part not in self._open_parts:
            if len(self._open_parts) >= MAX_OPEN_PARTS:
                del self._open_parts[next(iter(self._open_parts))]
            arrays = np.load(io.BytesIO(_read_file(self.path, self.parts[part])))
            self._open_parts[part] = (
                PerfectHash(arrays["sizes"], arrays["words"]),
                arrays["slots"],
            )
        return self._open_parts[part]

    def _read_ids(self, file: pa.NativeFile, offset: int, length: int) -> np.ndarray:
        itemsize = self.id_type.itemsize
        return np.frombuffer(
            file.read_at(length * itemsize, offset * itemsize), self.id_type
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize documents without special tokens, append ``end_id`` to each, and write the store.

    Set ``by_word`` for a tokenizer that splits on whitespace and discards it. Each task then caches
    token ids per word, which produces the same output several times faster.

    Null text is treated as empty and stored as just ``end_id``. Rows with a null id cannot be
    looked up and are dropped. For duplicate ids, the text that sorts first is kept.
    """
    path, spark = _absolute(path), docs.sparkSession
    fs, directory = FileSystem.from_uri(path)
    if fs.get_file_info(f"{directory}/{MANIFEST}").is_file:
        raise FileExistsError(f"There is a token store at {path} already.")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    id_type = _Encoder(tokenizer_json.value, end_id, by_word).id_type
    fs.create_dir(directory)

    df = with_valid_text(docs.select(col("doc_id").cast("bigint"), "text"))
    df = df.filter("doc_id IS NOT NULL")
    n_rows, n_bytes = df.agg(
        count("*"), zeroifnull(F.sum(octet_length("text") + 1))
    ).first()
    # Use smaller shards for a small corpus so that tokenization still runs on all cores.
    min_shards = min(
        spark.sparkContext.defaultParallelism, n_bytes // TEXT_CHUNK_BYTES + 1
    )
    shard_count = max(math.ceil(n_bytes / shard_text_bytes), min_shards)
    part_count = max(math.ceil(n_rows / keys_per_part), 1)

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = chunk_batches(_deduplicate_by_id(batches), max_bytes=TEXT_CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is not None:
            encoder = _Encoder(tokenizer_json.value, end_id, by_word)
            yield from _write_shard(path, encoder, chain([first_chunk], chunks))

    def write_part(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        part = key[0].as_py()
        return pa.table(
            {"part": [part], "file": [_write_index_part(path, part, entries)]}
        )

    entries = materialize(
        df.repartitionByRange(shard_count, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_shard,
            "fingerprint bigint, shard int, offset bigint, length bigint, file string",
        )
    )
    index_df = entries.drop("file").withColumn(
        "part", pmod("fingerprint", lit(part_count))
    )
    parts = (
        index_df.groupBy("part")
        .applyInArrow(write_part, "part bigint, file string")
        .collect()
    )
    shard_sizes = entries.groupBy("shard", "file").agg(F.sum("length").alias("ids"))
    shards = [row.asDict() for row in sorted(shard_sizes.collect())]
    part_files = list(map(dict(parts).get, range(part_count)))
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": shards,
        "parts": part_files,
    }
    _write_file(path, MANIFEST, json.dumps(manifest).encode())
    return TokenStore(path)


def _write_shard(
    path: str, encoder: _Encoder, chunks: Batches
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard and yield each document's index entry with the shard's ``file``."""
    shard = TaskContext.get().partitionId()
    file_name = _unique_file_name("shard", shard, "ids")
    tokens_written = 0
    with _create_file(path, file_name) as file:
        for chunk in chunks:
            ids, lengths = encoder.encode(chunk["text"].cast(pa.string()))
            file.write(ids)
            yield pa.record_batch(
                {
                    "fingerprint": _fingerprints(chunk["doc_id"].to_numpy()),
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": tokens_written + lengths.cumsum() - lengths,
                    "length": lengths,
                    "file": pa.repeat(file_name, len(chunk)),
                }
            )
            tokens_written += len(ids)


def _write_index_part(path: str, part: int, entries: pa.Table) -> str:
    """Write one index partition as a perfect hash table and return its file name."""
    fingerprints = entries["fingerprint"].to_numpy()
    perfect_hash = PerfectHash.build(fingerprints)
    slots = np.zeros(len(entries), SLOT)
    slot_indices = perfect_hash.slots(fingerprints)
    for field in SLOT.names:
        slots[field][slot_indices] = entries[field].to_numpy()
    file_name = _unique_file_name("index", part, "npz")
    buffer = io.BytesIO()
    np.savez(buffer, sizes=perfect_hash.sizes, words=perfect_hash.words, slots=slots)
    _write_file(path, file_name, buffer.getvalue())
    return file_name


class _Encoder:
    """Encodes text as token ids, using a size-bounded word cache when ``by_word`` is set."""

    def __init__(self, config: str, end_id: int, by_word: bool):
        # Each Spark task gets one core, so tokenizer threads would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(config)
        self.end_id = end_id
        self.by_word = by_word
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = (
            "<u2" if max(self.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
        )
        text_ids, *word_ids = self._encode_each(
            pa.array(["A b.\n\tc ", "A", "b.", "c"])
        ).to_pylist()
        if by_word and text_ids != sum(word_ids, []):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot work word by word."
            )
        self.plain = PlainWords(self.tokenizer) if PlainWords.suits(config) else None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text lengths."""
        encoded = (
            _encode_by_word(texts, self._encode_words)
            if self.by_word
            else self._encode_each(texts)
        )
        ids = encoded.flatten().to_numpy().astype(self.id_type)
        offsets = encoded.offsets.to_numpy()
        return (
            np.insert(ids, offsets[1:], self.end_id),
            np.diff(offsets).astype(np.int64) + 1,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self.plain:
            return _encode_by_word(self.plain.spaced_out(words), self._recall)
        return self._recall(words)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table from this chunk's words only, and probe it with the cached words.
        matches = pc.index_in(self.words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        self.words = pa.concat_arrays([self.words, words.take(cache_misses)])
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_new(words.take(cache_misses))]
        )
        return self.ids.take(indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        if not self.plain:
            return self._encode_each(words)
        is_run = self.plain.is_run(words).to_numpy(zero_copy_only=False)
        run_ids = self.plain.encode_runs(words.filter(is_run), self.id_type)
        other_ids = self._encode_each(words.filter(~is_run))
        indices = (
            np.where(is_run, is_run.cumsum(), len(run_ids) + (~is_run).cumsum()) - 1
        )
        return pa.concat_arrays([run_ids, other_ids]).take(indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        arrays = [pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))]
        for chunk in chunk_batches(
            [pa.record_batch({"text": texts})], max_bytes=ENCODE_BYTES
        ):
            encoded = self.tokenizer.encode_batch_fast(
                chunk[0].to_pylist(), add_special_tokens=False
            )
            arrays.append(
                pa.array([encoding.ids for encoding in encoded], arrays[0].type)
            )
        return pa.concat_arrays(arrays)

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = self._encode_each(self.words)


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply ``encode`` to the distinct words and reassemble the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    word_ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(words.offsets), word_ids.flatten()
    )


def _deduplicate_by_id(batches: Batches) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in filter(len, batches):
        ids = batch["doc_id"].to_numpy()
        yield batch.filter(np.append(ids[0] != previous_id, ids[1:] != ids[:-1]))
        previous_id = ids[-1]


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash keys to collision-free fingerprints, so a lookup never returns the wrong document."""
    return hash_keys(doc_ids, 0).view(np.int64)


def _unique_file_name(prefix: str, number: int, extension: str) -> str:
    return f"{prefix}-{number:06d}-{uuid.uuid4().hex[:12]}.{extension}"


def _absolute(path: str) -> str:
    return path if ":/" in path else str(Path(path).absolute())


def _open_file(path: str, name: str) -> pa.NativeFile:
    fs, directory = FileSystem.from_uri(path)
    return fs.open_input_file(f"{directory}/{name}")


def _create_file(path: str, name: str) -> pa.NativeFile:
    fs, directory = FileSystem.from_uri(path)
    return fs.open_output_stream(f"{directory}/{name}")


def _read_file(path: str, name: str) -> bytes:
    with _open_file(path, name) as file:
        return file.read()


def _write_file(path: str, name: str, content: bytes) -> None:
    with _create_file(path, name) as file:
        file.write(content)
