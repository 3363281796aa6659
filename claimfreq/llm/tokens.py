"""Token ids of whole texts, encoded piece by piece with a cache.

A byte-level BPE tokenizer never merges across a single space or line break
between two other characters, nor from a letter or digit to a sign after it. So
texts are cut there, in numpy; pieces repeat, most come from the cache, and the
ids are those of the whole text. Tokens added to the vocabulary, such as an end
marker, are pieces of their own wherever a text contains them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimfreq.llm.wordhash import run_hashes, text_bytes

_SPACE, _SIGN, _ALPHANUMERIC = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[*range(9, 14), *range(28, 33)]] = True
_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN[33:127] = ~_ALPHANUMERIC[33:127]
#: Byte-level BPE writes bytes that do not print as the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_AS_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
SPACE_LETTER = chr(_AS_LETTERS[32])


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's text, to send to the tasks. The folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists and where each list begins. A null list has none."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(counts)))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """`batch` in parts whose texts (or lists) have at most so many bytes (or values), or
    of one row."""
    values = batch[column]
    edges, at = (list_values if pa.types.is_list(values.type) else text_bytes)(values)[1], 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def cuts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where pieces begin: at every text, at a space or line break between two other
    characters, and at a sign after a letter or digit."""
    space = _SPACE[data]
    for lead, follow in ((0xC2, (0x85, 0xA0)), (0xE1, (0x9A,)), (0xE2, (0x80, 0x81)), (0xE3, (0x80,))):
        at = np.flatnonzero(data[:-1] == lead)  # characters that may be wide spaces
        at = at[np.isin(data[at + 1], follow)]
        for j in range(2 if lead == 0xC2 else 3):
            space[np.minimum(at + j, len(data) - 1)] = True
    begin = np.zeros(len(data), bool)
    begin[1:-1] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & ~space[:-2] & ~space[2:]
    begin[1:] |= _SIGN[data[1:]] & _ALPHANUMERIC[data[:-1]]
    begin[edges[:-1][edges[:-1] < len(data)]] = True
    return np.flatnonzero(begin)


class Cutter:
    """Cuts texts into pieces, with each of the tokens `added` to the vocabulary as one."""

    def __init__(self, added: set[bytes]):
        self.added = added
        self.pattern = b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))

    def piece_starts(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        if not self.added:
            return cuts(data, edges)
        raw, bounds, find = data.tobytes(), edges.tolist(), re.compile(self.pattern).finditer
        spans = [x.span() for a, b in zip(bounds[:-1], bounds[1:], strict=True) for x in find(raw, a, b)]
        if not spans:
            return cuts(data, edges)
        begin, end = np.array(spans).T
        starts = cuts(data, np.unique(np.concatenate((edges, begin, end))))
        token = np.searchsorted(begin, starts) - 1  # the last one that begins before
        return starts[(token < 0) | (starts >= end[token])]


class Encoder:
    #: A full cache becomes the older one and replaces it; pieces found there come back.
    cache_size = 300_000

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.cutter = Cutter({x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()})
        self.cache: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> Encoder:
        """One encoder for each Python worker, so its cache lasts over tasks. It is kept
        on the class, which a worker keeps also where the package came with the task."""
        kept = cls.__dict__.get("kept")
        if kept is None or kept.definition != definition:
            kept = cls.kept = cls(definition)
        return kept

    def encode(self, text: str | None, end: int | None = None) -> bytes:
        """Ids of `text` and then `end`, if given, as little-endian unsigned 32-bit integers."""
        return self.encode_all(pa.array([text], pa.string()), end)[0]

    def encode_all(self, texts: pa.Array, end: int | None = None) -> list[bytes]:
        """`encode` for each text. A null text is an empty one."""
        data, edges = text_bytes(texts)
        last = b"" if end is None else end.to_bytes(4, "little")
        if not len(data):
            return [last] * len(texts)
        starts = self.cutter.piece_starts(data, edges)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        pool = self.piece_ids(data, keys.tolist(), starts[first], ends[first])
        sizes = np.fromiter(map(len, pool), np.int64, len(pool)) // 4
        places, counts = np.cumsum(sizes) - sizes, sizes[which]
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = np.frombuffer(b"".join(pool), "<u4")[np.repeat(places[which] - before[:-1], counts) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, edges)]
        return [ids[a:b].tobytes() + last for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def id_bytes(self) -> list[bytes]:
        """The bytes that each id stands for, by id, and none for the last entry."""
        byte = {chr(letter): b for b, letter in _AS_LETTERS.items()} | {chr(b): b for b in _PRINTED}
        words = {i: bytes(map(byte.get, word)) for word, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        words |= {i: x.content.encode() for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        return [words.get(i, b"") for i in range(max(words) + 2)]

    def piece_ids(self, data: np.ndarray, keys: list[int], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of the distinct pieces with these hashes."""
        if len(self.cache) + len(keys) > self.cache_size:
            self.older, self.cache = self.cache, {}
        cache, older, raw, tokenize = self.cache, self.older, data.tobytes(), self.tokenizer.model.tokenize
        cache.update((key, older[key]) for key in keys if key in older)
        mixed = []
        for i in [i for i, key in enumerate(keys) if key not in cache]:
            piece = raw[starts[i] : ends[i]]
            word = piece[1:] if piece[0] == 32 else piece
            if piece not in self.cutter.added and (word.isalpha() or word and word.decode().isalpha()):  # one unit to the tokenizer
                symbols = piece.decode("latin-1").translate(_AS_LETTERS) if not word.isascii() else word.decode()
                if word.isascii() and word is not piece:
                    symbols = SPACE_LETTER + symbols
                cache[keys[i]] = array("I", [x.id for x in tokenize(symbols)]).tobytes()
            else:
                mixed.append((keys[i], piece.decode()))
        if mixed:
            found = self.tokenizer.encode_batch_fast([x[1] for x in mixed], add_special_tokens=False)
            cache.update((key, np.array(x.ids, "<u4").tobytes()) for (key, _), x in zip(mixed, found, strict=True))
        return [cache[key] for key in keys]
