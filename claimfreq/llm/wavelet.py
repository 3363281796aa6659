"""Token ids of a corpus in wavelet-matrix files.

A shard holds the tokens of consecutive documents as one bit-plane for each bit
of an id. With running counts of set bits the planes answer which token stands
at a place, how often a token occurs before it, and where its k-th occurrence
is, without decoding the shard.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimfreq.llm.files import read_file, write_file
from claimfreq.llm.tokens import Encoder, slices
from claimfreq.llm.workspace import Workspace

#: A shard is closed when it has so many tokens; one longer document is a shard of its own.
SHARD_TOKENS = 1 << 20


class WaveletMatrix:
    """Bit-planes from the highest bit down; zeros[k] is where plane k's ones go next."""

    def __init__(self, planes: np.ndarray, zeros: np.ndarray, size: int):
        self.planes, self.zeros, self.size = planes, zeros, size
        ones = np.bitwise_count(planes.view(np.uint64)).astype(np.int64)
        self.before = np.concatenate((np.zeros((len(planes), 1), np.int64), ones.cumsum(1)), axis=1)

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        width = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        tokens = tokens.astype(np.uint16 if width <= 16 else np.uint32)
        planes, zeros = np.zeros((width, (len(tokens) // 64 + 1) * 8), np.uint8), np.zeros(width, np.int64)
        for k in range(width):
            bit = tokens & (1 << (width - 1 - k)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[k, : len(packed)] = packed
            low = np.flatnonzero(~bit)
            zeros[k] = len(low)
            tokens = np.concatenate((tokens[low], tokens[np.flatnonzero(bit)]))
        return cls(planes, zeros, len(tokens))

    def _ones(self, k: int, at: int) -> int:
        word = int(self.planes[k].view(np.uint64)[at >> 6]) & ((1 << (at & 63)) - 1)
        return int(self.before[k, at >> 6]) + word.bit_count()

    def _step(self, k: int, at: int, bit: int) -> int:
        ones = self._ones(k, at)
        return int(self.zeros[k]) + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The token at place `at`."""
        token = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k, at >> 3]) >> (at & 7) & 1
            token, at = token << 1 | bit, self._step(k, at, bit)
        return token

    def _range(self, token: int, at: int) -> tuple[int, int]:
        low, high, width = 0, at, len(self.planes)
        if token >> width:
            return 0, 0
        for k in range(width):
            bit = token >> (width - 1 - k) & 1
            low, high = self._step(k, low, bit), self._step(k, high, bit)
        return low, high

    def rank(self, token: int, at: int) -> int:
        """How often `token` occurs before place `at`."""
        low, high = self._range(token, at)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The place of occurrence number `nth` (from 0) of `token`."""
        low, high = 0, self.size
        if nth >= self.rank(token, self.size):
            raise IndexError(f"token {token} occurs fewer than {nth + 1} times")
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > nth else (middle, high)
        return low

    def decode(self) -> np.ndarray:
        """All tokens in order."""
        width = len(self.planes)
        tokens = np.zeros(self.size, np.uint16 if width <= 16 else np.uint32)
        for k in range(width - 1, -1, -1):
            bit = np.unpackbits(self.planes[k], count=self.size, bitorder="little").view(bool)
            above = np.empty_like(tokens)
            above[np.flatnonzero(~bit)] = tokens[: self.zeros[k]]
            above[np.flatnonzero(bit)] = tokens[self.zeros[k] :] | tokens.dtype.type(1 << (width - 1 - k))
            tokens = above
        return tokens.astype(np.uint32)


def shard_bytes(doc_ids: list[int | None], lengths: list[int], tokens: np.ndarray) -> bytes:
    """One shard: its documents, their lengths and the wavelet matrix, compressed."""
    matrix, out = WaveletMatrix.build(tokens), io.BytesIO()
    np.savez(
        out,
        doc_ids=np.array([x or 0 for x in doc_ids], np.int64),
        known=np.array([x is not None for x in doc_ids], bool),
        lengths=np.array(lengths, np.int64),
        planes=matrix.planes,
        zeros=matrix.zeros,
    )
    data = out.getvalue()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def open_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, their lengths and the matrix of one shard."""
    size = int.from_bytes(data[:8], "little")
    parts = np.load(io.BytesIO(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True)))
    ids = [int(x) if ok else None for x, ok in zip(parts["doc_ids"], parts["known"], strict=True)]
    return ids, parts["lengths"], WaveletMatrix(parts["planes"], parts["zeros"], int(parts["lengths"].sum()))


def write_corpus(docs: DataFrame, tokenizer: str, end: int = 0) -> DataFrame:
    """Encode every text, add `end` to each, and write shards in ascending doc_id
    order (null ids first, equal ids by text). A null text is an empty one.
    Returns one row per shard: file, tokens, start (tokens in all shards before)."""
    ws = Workspace(docs.sparkSession, "corpus")
    folder = ws.path()

    def write(batches) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        ids, lengths, tokens, size = [], [], [], 0
        parts = (part for batch in batches for part in slices(batch))
        rows = (row for x in parts for row in zip(x["doc_id"], Encoder.shared(tokenizer).encode_all(x["text"], end), strict=True))
        done = False
        while not done:
            row = next(rows, None)
            done = row is None
            if row:
                found = row[1]
                ids.append(row[0].as_py())
                lengths.append(len(found) // 4)
                tokens.append(found)
                size += len(found) // 4
            if ids and (done or size >= SHARD_TOKENS):
                file = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.wavelet"
                write_file(file, shard_bytes(ids, lengths, np.frombuffer(b"".join(tokens), "<u4")))
                yield pa.RecordBatch.from_pydict({"file": [file], "tokens": [size]})
                ids, lengths, tokens, size = [], [], [], 0
                number += 1

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    shards = ws.save(ordered.mapInArrow(write, "file string, tokens long"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("file", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_corpus(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (tokens before it in the corpus)
    and its ids as little-endian unsigned 32-bit integers."""

    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                ids, lengths, matrix = open_shard(read_file(file))
                tokens, ends = matrix.decode(), np.cumsum(lengths)
                for at in range(0, len(ids), 512):
                    to = slice(at, at + 512)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids[to], pa.int64()),
                            pa.array(start + ends[to] - lengths[to]),
                            pa.array([tokens[e - n : e].tobytes() for e, n in zip(ends[to], lengths[to], strict=True)], pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    tasks = max(spark.sparkContext.defaultParallelism, shards.count())
    return shards.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")
