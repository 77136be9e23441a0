"""Write a corpus as token ids in patched frame-of-reference blocks, and read it back.

Format.  Documents follow each other in ascending id order.  A segment is a run of whole
documents of about a million ids, stored as one binary value:

    uint32  number of blocks
    uint32  byte offset of each block, from the end of this index, and the total length
    blocks  of 8192 ids each, the last one shorter:
            uint32 minimum, uint8 width, uint16 number of ids, uint16 number of exceptions,
            the ids less the minimum in ``width`` bits each (high bit first, whole bytes),
            uint16 positions of the exceptions, uint32 values of the exceptions

The width holds the 99th percentile of a block's ids; larger ones are exceptions.  The
segments are rows of Parquet files, so any store that Spark writes to can hold them and
a lost task is simply repeated.  Beside each segment stand its documents' ids and places.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shopscope import runtime
from shopscope.llm.common import read_documents, ship_package

BLOCK_IDS = 8192
SEGMENT_IDS = 1 << 20
WIDTH_PERCENTILE = 99
_MAX_CACHED_CHUNKS = 1_000_000
#: Below it, lower case is a matter of single letters, but for U+0130.
_FIRST_RARE_LETTER = "\u0250"
_BYTES = ByteLevel(add_prefix_space=False, use_regex=False)
_HEAD = struct.Struct("<IBHH")


class ChunkEncoder(dict):
    """Token ids of texts, put together from those of white-space separated chunks.

    For vocabularies of lower-case text that never join across white space, nor letters
    with the full stop or comma behind them.  Each distinct chunk is encoded once while it
    stays in the table; plain words go straight to the vocabulary's model.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.rstrip(b".,").decode()
        if not text.isalpha() or max(text) >= _FIRST_RARE_LETTER or "\u0130" in text:
            ids = _as_bytes(self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids)
        elif (word := text.lower().encode()) != chunk:
            ids = self[word] + self[chunk[len(text.encode()):]]
        else:
            ids = _as_bytes([token.id for token in self.model.tokenize(_BYTES.pre_tokenize_str(text)[0][0])])
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of one whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.encode().split()))


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _encoder(path: str) -> ChunkEncoder:
    """One encoder for each Python worker, so its table outlasts a task."""
    return ChunkEncoder(path)


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    rest = ids - np.uint32(low)
    at = len(rest) * WIDTH_PERCENTILE // 100
    width = max(1, int(np.partition(rest, min(at, len(rest) - 1))[min(at, len(rest) - 1)]).bit_length())
    large = np.flatnonzero(rest >> np.uint32(width - 1) > 1)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return (_HEAD.pack(low, width, len(ids), len(large)) + np.packbits(bits).tobytes()
            + large.astype("<u2").tobytes() + ids[large].astype("<u4").tobytes())


def unpack_block(block: bytes) -> np.ndarray:
    low, width, n, exceptions = _HEAD.unpack_from(block)
    end = _HEAD.size + (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    packed = np.frombuffer(block, np.uint8, end - _HEAD.size, _HEAD.size)
    bits[:, 32 - width:] = np.unpackbits(packed, count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype("<u4") + np.uint32(low)
    places = np.frombuffer(block, "<u2", exceptions, end)
    ids[places] = np.frombuffer(block, "<u4", exceptions, end + 2 * exceptions)
    return ids


def pack_segment(ids: np.ndarray) -> bytes:
    blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
    starts = np.cumsum([0, *map(len, blocks)]).astype("<u4")
    return struct.pack("<I", len(blocks)) + starts.tobytes() + b"".join(blocks)


def read_ids(segment: bytes, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only the blocks that hold them are unpacked."""
    (count,) = struct.unpack_from("<I", segment)
    starts, base = np.frombuffer(segment, "<u4", count + 1, 4), 8 + 4 * count
    first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
    blocks = [unpack_block(segment[base + starts[i]:base + starts[i + 1]]) for i in range(first, last)]
    return np.concatenate([np.empty(0, "<u4"), *blocks])[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        part, segment, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        doc_ids, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            documents = pa.StructArray.from_arrays(
                [pa.array(doc_ids, id_type), pa.array(np.cumsum(lengths) - lengths), pa.array(lengths)],
                ["doc_id", "start", "n_tokens"])
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([segment]), pa.array([int(lengths.sum())]),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), documents),
                 pa.array([pack_segment(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())],
                ["part", "segment", "n_tokens", "documents", "ids"])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text or "") + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield row()
                    doc_ids, ids, size, segment = [], [], 0, segment + 1
        if ids:
            yield row()
    return run


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode the whole texts of (doc_id, text) rows and write them to a new folder.

    ``end_id`` closes each document; null and empty texts consist of it alone.  Rows with
    equal ids stand side by side, those without id first; other columns are left out.
    The tokenizer file must be of the kind that ``ChunkEncoder`` describes.
    """
    ship_package(documents.sparkSession)
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode(tokenizer_path, end_id), "part long, segment long, n_tokens long, documents array<struct<"
                 f"doc_id: {doc_type}, start: long, n_tokens: long>>, ids binary")
     .write.option("compression", "none").parquet(path))


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            documents, segment = batch.column("documents")[i].values, batch.column("ids")[i].as_py()
            everything = read_ids(segment, 0, batch.column("n_tokens")[i].as_py())
            starts, lengths = (documents.field(x).to_numpy() for x in ("start", "n_tokens"))
            ids = [everything[a:a + n].tobytes() for a, n in zip(starts.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [documents.field("doc_id"), pa.array(starts + batch.column("before")[i].as_py()), pa.array(lengths),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (the number of ids before it in
    the whole corpus), n_tokens and the CRC-32 of its ids, each unpacked from the blocks."""
    ship_package(spark)
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = (segments.select("part", "segment", "n_tokens").withColumn("in_part", in_part).join(parts, "part")
              .select("part", "segment", (F.col("before_part") + F.col("in_part")).alias("before")))
    doc_type = segments.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    return (segments.join(starts, ["part", "segment"])
            .mapInArrow(_documents_of, f"doc_id {doc_type}, start long, n_tokens long, ids_crc32 long"))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = runtime.fresh_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, path)
    return read_token_files(spark, path)
