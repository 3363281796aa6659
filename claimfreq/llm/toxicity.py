"""Toxicity scores from a small convolutional network, trained in numpy.

A word's embedding is the sum of two, found by the hash of the word and of its
first letters, so unseen endings of a known stem count too. Filters over one, two and three words in a row
are pooled by their maximum over the whole text, so a few toxic words count in a
text of any length. The network learns from a bounded sample of labelled
documents; every text is then scored in full by the tasks.

Scores are shifted so that 0.7 separates best overall. On top of that each
language gets its own threshold, learned from labelled documents that the network
was not fitted to; the score itself never sees the language.

Defined results for odd rows: a null, empty or wordless text has the score of a
text without any evidence; without labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimfreq.llm.wordhash import ALPHANUMERIC, word_hashes

WORDS_BITS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
PREFIX = 5
PAD = 0
_BLOCK = 1 << 16
DECISION = 0.7


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, ids: np.ndarray) -> np.ndarray:
        """Filter outputs at each place of `ids` but the last two, which pad it."""
        x = self.embeddings[ids[:, 0]] + self.embeddings[ids[:, 1]]
        n = len(ids) - 2
        parts = [sum(x[j : j + n] @ w[j] for j in range(len(w))) + b for w, b in zip(self.filters, self.biases, strict=True)]
        return np.maximum(np.concatenate(parts, axis=1), 0)

    def logits(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """One value per text; texts are laid out by `padded`."""
        pooled = np.zeros((len(begins) - 1, len(self.weights)), np.float32)
        for at in range(0, begins[-1], _BLOCK):
            to = min(at + _BLOCK, begins[-1])
            out = self.responses(ids[at : to + 2])
            out[ids[at:to, 0] == PAD] = 0
            first = np.searchsorted(begins, at, "right") - 1
            last = np.searchsorted(begins, to, "left")
            starts = np.maximum(begins[first:last], at) - at
            pooled[first:last] = np.maximum(pooled[first:last], np.maximum.reduceat(out, starts))
        return pooled @ self.weights + self.offset


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word and of its stem, two pads after every text, and where
    texts begin."""
    hashes, begins = word_hashes(texts, ALPHANUMERIC)
    stems, _ = word_hashes(texts, ALPHANUMERIC, PREFIX)
    words = (np.stack((hashes, stems), axis=1) >> np.uint64(64 - WORDS_BITS)).astype(np.int32)
    words += np.array([1, 1 + (1 << WORDS_BITS)], np.int32)
    counts = np.diff(begins)
    ids = np.full((len(words) + 2 * len(counts) + 2, 2), PAD, np.int32)
    ids[np.arange(len(words)) + 2 * np.repeat(np.arange(len(counts)), counts)] = words
    return ids, begins + 2 * np.arange(len(begins))


def fit(docs: DataFrame, labels: DataFrame, most: int = 3000, epochs: int = 4, seed: int = 5) -> Network | None:
    """Learn from labelled documents (labels: doc_id, toxic), at most `most` toxic and
    twice as many others, chosen by the hash of their id. A fifth of them is kept
    out of the fit and sets the thresholds. None if one kind is missing."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("labelled"), "toxic").distinct()
    chosen = None
    for kind, rows in ((1, most), (0, 2 * most)):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(rows)
        chosen = part if chosen is None else chosen.unionAll(part)
    sample = (
        docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("string").alias("text"), "toxic")
        .toArrow()
        .sort_by("doc_id")
    )
    toxic = sample["toxic"].to_numpy().astype(np.float32)
    if len(np.unique(toxic)) < 2:
        return None
    ids, begins = padded(sample["text"].combine_chunks())
    texts = [ids[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
    rng = np.random.default_rng(seed)
    apart = rng.random(len(texts)) < 0.2
    network = _start(texts, toxic, ~apart, rng)
    _train(network, texts, toxic, np.flatnonzero(~apart), epochs, rng)
    if len(np.unique(toxic[apart])) < 2:
        apart[:] = True
    logits = network.logits(ids, begins)[apart]
    best = _threshold(logits, toxic[apart])
    network.offset = float(np.log(DECISION / (1 - DECISION)) - best)
    langs = np.array(sample["lang"].to_pylist())[apart]
    for lang in np.unique(langs):
        own = langs == lang
        if toxic[apart][own].sum() >= 20:
            cut = _threshold(logits[own], toxic[apart][own]) + network.offset
            network.thresholds[str(lang)] = float(1 / (1 + np.exp(-cut)))
    return network


def _start(texts: list[np.ndarray], toxic: np.ndarray, use: np.ndarray, rng: np.random.Generator) -> Network:
    """Random weights, but the first embedding number says by how many standard
    errors, beyond four, a word or stem is more frequent in toxic texts."""
    size = 1 + (2 << WORDS_BITS)
    seen = np.zeros((2, size), np.float32)
    for text, kind in zip([t for t, u in zip(texts, use, strict=True) if u], toxic[use].astype(int), strict=True):
        seen[kind, np.unique(text)] += 1
    n = np.bincount(toxic[use].astype(int), minlength=2).astype(np.float32)
    share = seen.sum(0) / n.sum()
    lift = (seen[1] / n[1] - seen[0] / n[0]) / np.sqrt((share * (1 - share) + 1 / n.sum()) * (1 / n[0] + 1 / n[1]))
    embeddings = rng.normal(0, 0.02, (size, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.clip((lift - 4) / 5, 0, 2)
    embeddings[PAD] = 0
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] = np.abs(f[0, 0]) + 0.3
    return Network(embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], np.full(len(WIDTHS) * FILTERS, 0.05, np.float32), -1.0)


def _train(network: Network, texts: list[np.ndarray], toxic: np.ndarray, use: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Logistic loss with Adam on the small weights; embeddings take plain steps at
    the places that won the maximum."""
    small = [*network.filters, *network.biases, network.weights]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in small]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(use), max(1, len(use) // 32)):
            grads = [np.zeros_like(x) for x in small]
            error_sum, moved = 0.0, []
            for i in batch:
                ids = np.concatenate((texts[i], np.full((2, 2), PAD, np.int32)))
                out = network.responses(ids)[: max(1, len(texts[i]) - 2)]
                at = out.argmax(0)
                pooled = out[at, np.arange(len(at))]
                error = 1 / (1 + np.exp(-(pooled @ network.weights + network.offset))) - toxic[i]
                error_sum += error
                grads[-1] += error * pooled
                back = np.where(pooled > 0, error * network.weights, 0).reshape(len(WIDTHS), FILTERS)
                for k, width in enumerate(WIDTHS):
                    grads[len(WIDTHS) + k] += back[k]
                    words = ids[at[k * FILTERS : (k + 1) * FILTERS] + np.arange(width)[:, None]]
                    grads[k] += np.einsum("wfd,f->wdf", network.embeddings[words].sum(2), back[k])
                    moved.append((words, np.einsum("wdf,f->wfd", network.filters[k], back[k])))
            step += 1
            for x, g, (m, v) in zip(small, grads, moments, strict=True):
                g /= len(batch)
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            network.offset -= 0.3 * float(error_sum) / len(batch)
            for words, change in moved:
                np.subtract.at(network.embeddings, words, 0.5 * change[:, :, None] / len(batch))
            network.embeddings[PAD] = 0


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """A cut with the best F1, in the gap below the last logit it takes in. It lies near
    that logit, as the sample has fewer harmless texts than a corpus."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    best = int(f1.argmax())
    ranked = logits[order]
    return float(0.8 * ranked[best] + 0.2 * ranked[min(best + 1, len(ranked) - 1)])


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document measure the scores and are not learned from:
    a third of all ids. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` whose score is below the threshold of their language."""
    network = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, network).where("not toxic").select("doc.*")


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """`docs` with score (0 to 1), threshold (of the row's language) and toxic."""
    names = docs.columns
    if network is None:
        return docs.select(F.struct(*names).alias("doc"), F.lit(0.0).alias("score"), F.lit(DECISION).alias("threshold"), F.lit(False).alias("toxic"))

    def run(batches) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                logits = network.logits(*padded(batch["text_to_score"]))
                scores = 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))
                limits = np.array([network.thresholds.get(x, DECISION) for x in batch["language"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"], pa.array(scores), pa.array(limits), pa.array(scores >= limits)], ["doc", "score", "threshold", "toxic"]
                )

    rows = docs.select(F.struct(*names).alias("doc"), F.col("text").cast("string").alias("text_to_score"), F.col("lang").cast("string").alias("language"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, score double, threshold double, toxic boolean")
