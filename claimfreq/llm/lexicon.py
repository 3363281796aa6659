"""A lexicon of frequent words and their token ids as one file.

The words form a minimal acyclic transducer: words with a common beginning share
its states, and states from which the same endings lead on are one state. Each
arc carries how many words come before those behind it, so the arcs of a word add
up to its number, under which its token ids are listed. The file is an Arrow file,
which tasks map into memory instead of reading it.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa

#: Ends every word. No UTF-8 text has this byte.
END = 255


def compile_words(ids: dict[bytes, bytes]) -> bytes:
    """The lexicon file for words and their ids (little-endian unsigned 32-bit integers)."""
    words = sorted(word + b"\xff" for word in ids)
    states: dict[tuple, int] = {(): 0}  # by their arcs, so equal ones are found again
    behind = [1]  # words that can be completed from each state
    path: list[list[tuple[int, int]]] = [[]]  # the arcs so far of the states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = tuple(path.pop())
            if arcs not in states:
                states[arcs] = len(states)
                behind.append(sum(behind[to] for _, to in arcs))
            path[-1].append((last[len(path) - 1], states[arcs]))

    for word in words:
        same = next(i for i, byte in enumerate(word) if i >= len(last) or byte != last[i])
        close(same)
        path += [[] for _ in word[same:]]
        last = word
    close(0)
    root = len(states)
    keys, targets, before = [], [], []
    for state, arcs in [*((n, arcs) for arcs, n in states.items()), (root, path[0])]:
        skipped = 0
        for byte, to in arcs:
            keys.append(state << 8 | byte)
            targets.append(to)
            before.append(skipped)
            skipped += behind[to]
    listed = [ids[word[:-1]] for word in words]
    columns = {
        "keys": np.array(keys, np.int64),
        "targets": np.array(targets, np.int64),
        "before": np.array(before, np.int64),
        "edges": np.cumsum([0, *(len(x) // 4 for x in listed)], dtype=np.int64),
        "ids": np.frombuffer(b"".join(listed), "<u4"),
    }
    table = pa.table({name: pa.array([values]) for name, values in columns.items()})
    out = io.BytesIO()
    with pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table)
    return out.getvalue()


class Lexicon:
    def __init__(self, source):
        """`source`: a lexicon file's path, mapped into memory, or its bytes."""
        table = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source).read_all()
        self.keys, self.targets, self.before, self.edges, self.ids = (
            table[name].chunk(0).values.to_numpy() for name in ("keys", "targets", "before", "edges", "ids")
        )
        self.root = int(self.keys[-1]) >> 8 if len(self.keys) else 0

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word data[start:end], or -1 if the lexicon lacks it. All words
        take one arc at a time together."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        going, at = np.arange(len(starts)), starts.astype(np.int64)
        ends, state, number = ends.astype(np.int64), np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(going):
            over = at == ends
            key = state << 8 | np.where(over, END, data[np.minimum(at, len(data) - 1)])
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            number = number + self.before[arc]
            done = known & over
            found[going[done]] = number[done]
            on = known & ~over
            going, at, ends, state, number = going[on], at[on] + 1, ends[on], self.targets[arc[on]], number[on]
        return found

    def word_ids(self, number: int) -> np.ndarray:
        return self.ids[self.edges[number] : self.edges[number + 1]]
