"""Encode and decode whole texts, with a lexicon of the corpus's frequent words.

The words of all documents are counted, and the most frequent ones are compiled
with their token ids into one memory-mapped file (see `lexicon`) that every
machine gets once. Words that it lacks are merged by the tokenizer. So its size
changes the speed, never the ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfreq.llm.files import write_file
from claimfreq.llm.lexicon import Lexicon, compile_words
from claimfreq.llm.tokens import Encoder, list_values, slices
from claimfreq.llm.wordhash import run_hashes, text_bytes
from claimfreq.llm.workspace import Workspace

#: Words of more bytes are not counted; the tokenizer merges them.
LONGEST_WORD = 64


def count_words(docs: DataFrame, tokenizer: str) -> DataFrame:
    """word (binary) and n: how often each piece of text that the tokenizer encodes by
    itself occurs in all documents."""

    cutter = Encoder(tokenizer).cutter

    def count(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, edges = text_bytes(part["text"])
                if not len(data):
                    continue
                starts = cutter.piece_starts(data, edges)
                ends = np.append(starts[1:], len(data))
                short = ends - starts <= LONGEST_WORD
                starts, ends = starts[short], ends[short]
                _, first, counts = np.unique(run_hashes(data, starts, ends), return_index=True, return_counts=True)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

    words = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word binary, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, tokenizer: str, least_share: float = 2e-6) -> str:
    """Compile the frequent words of `docs` and send the file to every machine. Returns
    its name there. A word is frequent if its occurrences take at least `least_share` of
    all bytes, so there are never more than 1 / least_share of them."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    frequent = count_words(docs, tokenizer).where(F.col("n") * F.octet_length("word") >= size * least_share).select("word").collect()
    words = [bytes(r.word) for r in frequent]
    data, edges = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    ids = Encoder(tokenizer).piece_ids(data, list(range(len(words))), edges[:-1], edges[1:]) if words else []
    path = Workspace(spark, "lexicon").path()
    write_file(path, compile_words(dict(zip(words, ids, strict=True))))
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


class LexiconEncoder(Encoder):
    """An encoder that takes the ids of known words from a lexicon. What it has to merge
    are rare words, of which few are worth keeping."""

    lexicon: Lexicon
    cache_size = 25_000

    def piece_ids(self, data: np.ndarray, keys: list[int], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        number = self.lexicon.find(data, starts, ends)
        edges = self.lexicon.edges
        ids, a, b = self.lexicon.ids.tobytes(), (4 * edges[number]).tolist(), (4 * edges[number + 1]).tolist()
        pool = [ids[i:j] for i, j in zip(a, b, strict=True)]
        unknown = np.flatnonzero(number < 0)
        merged = super().piece_ids(data, [keys[i] for i in unknown.tolist()], starts[unknown], ends[unknown])
        for i, found in zip(unknown.tolist(), merged, strict=True):
            pool[i] = found
        return pool


def _speller(tokenizer: str) -> Callable[[np.ndarray, np.ndarray], list[str]]:
    """A function that spells out lists of ids, given all values and where lists begin."""
    letters = Encoder(tokenizer).id_bytes()
    table, begins = np.frombuffer(b"".join(letters), np.uint8), np.cumsum([0, *map(len, letters)])

    def spell(ids: np.ndarray, edges: np.ndarray) -> list[str]:
        ids = np.where((ids >= 0) & (ids < len(begins) - 2), ids, len(begins) - 2)
        sizes = begins[ids + 1] - begins[ids]
        before = np.concatenate(([0], np.cumsum(sizes)))
        data = table[np.repeat(begins[ids] - before[:-1], sizes) + np.arange(before[-1])].tobytes()
        bounds = before[edges].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    return spell


def encode(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """doc_id, ids (an array) of every text, as the tokenizer gives them for the whole
    text, and decoded, the text that these ids stand for (see `decode`). `lexicon` is the
    name that `share_lexicon` returned. A null or empty text has no ids. Equal rows stay;
    other columns of `docs` are not returned."""
    spell = _speller(tokenizer)

    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder = LexiconEncoder.shared(tokenizer)
        encoder.lexicon = Lexicon(SparkFiles.get(lexicon))
        for batch in batches:
            for part in slices(batch):
                found = encoder.encode_all(part["text"])
                edges = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                ids = np.frombuffer(b"".join(found), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(edges), pa.array(ids)), pa.array(spell(ids, edges), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and the text that the ids stand for. Ids outside the vocabulary
    stand for nothing, and bytes that are no UTF-8 for the replacement character."""
    spell = _speller(tokenizer)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = pa.array(spell(*list_values(part["ids"])), pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
