"""Operators that rewrite, encode or count whole texts, against plain versions of
themselves. Texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimfreq.llm import bpe, fill_in_middle, filter_audit, queries
from claimfreq.llm.lexicon import Lexicon, compile_words
from claimfreq.llm.tokens import read_tokenizer

DOCS = "doc_id long, text string, lang string, n long, form string, part string, digest string, ids string, word string, good string, doc string"
TEXTS = [
    None,
    "",
    "\n",
    "𝒳",
    "one",
    "a $1 \\b\n\r é𝒳 end" * 3,
    "has <P> a marker",
    "<",
    "S>P><M",
    "it's  <|endoftext|> 日本 語\0 y\r\n z<|endoftext|>",
    "x" * 70_000 + " y" * 60_000,
    "Many words " * 150,
    "Many words " * 150,
    "NO " * 40 + "#tags & signs | here",
]
TEXTS += [f"a<S b{'>' * (i % 3)}\n𝒳 and {' '.join(f'w{k}' for k in range(i * 5))}" for i in range(50)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], 7, *["x"] * 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digits[at : at + 8], 16) for at in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in draw[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if draw[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_rearranged_texts(spark, docs):
    docs = docs.union(docs.limit(4)).union(docs.limit(7).withColumn("doc_id", F.lit(None)))
    output = fill_in_middle.rearrange(docs)
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    rows = output.select("doc.doc_id", "doc.text", "n", "form", "output", "prefix_chars", "middle_chars", restored).collect()
    assert len(rows) == len(TEXTS) + 11 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for doc_id, text, *got, back in rows:
        assert tuple(got) == rearranged(doc_id, text) and back == (text or "")
    assert fill_in_middle.rearrange(docs.limit(0)).collect() == []
    assert {r.form for r in fill_in_middle.rearrange(docs, plain_percent=100).collect()} == {"plain"}


def fails(text: str, copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), re.search("[#$%&*|]", text), copy)
    return "".join(letter for letter, failed in zip("ABCDE", checks, strict=True) if failed)


def removals(docs, labels):
    """The audit, one document and one order at a time."""
    first, parts, out = {}, defaultdict(list), []
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in docs:
        parts[lang or ""].append((set(fails(text or "", first[text or ""] < doc_id)), *labels.get(doc_id, (0, 0))))
    for part, rows in parts.items():
        all_orders, steps = Counter(), []
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                removed = [r for r in rows if letter in r[0] and not r[0] & set(order[: step - 1])]
                all_orders[letter] += len(removed)
                kept = sum(not r[0] & set(order[:step]) for r in rows)
                failing = sum(letter in r[0] for r in rows)
                alone = sum(r[0] == {letter} for r in rows)
                good, toxic = (sum(r[i] == 1 for r in removed) for i in (1, 2))
                steps.append((part, "".join(order), step, kept, len(removed), failing - len(removed), alone, good, toxic))
        out += [(*s, all_orders[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_filter_audit(spark, docs):
    marks = {i: (i % 2, None if i % 5 else 1) for i in range(0, len(TEXTS), 2)} | {3: (1, 0), 999: (1, 1)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.audit(docs, labels).collect()))
    assert got == removals([(r.doc_id, r.text, r.lang) for r in docs.collect()], marks)
    assert filter_audit.audit(docs.limit(0), labels).collect() == []


def test_a_repeated_row_and_a_missing_id_are_copies(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (4, "same", "en"), (4, "same", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 0, 0)], "doc_id long, quality int, toxic int")
    first = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (1, 2, 1)


def test_encoded_and_decoded_texts(spark, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: plain.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}
    for least_share in (2, 1e-3, 0):
        lexicon = bpe.share_lexicon(docs, read_tokenizer(), least_share)
        rows = bpe.decode(bpe.encode(docs, read_tokenizer(), lexicon), read_tokenizer()).collect()
        assert {r.doc_id: r.ids for r in rows} == want and {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.encode(docs.limit(0), read_tokenizer(), lexicon).collect() == []
    broken = spark.createDataFrame([(1, [220, 50256, 10**6, -1]), (2, None), (3, plain.encode("é").ids[:1]), (4, plain.encode("𝒳").ids[:-1])], "doc_id long, ids array<int>")
    for r in bpe.decode(broken, read_tokenizer()).collect():
        assert r.text == plain.decode([i for i in r.ids or [] if 0 <= i <= 50256], skip_special_tokens=False)


def test_lexicon_shares_endings():
    ids = {w.encode(): np.arange(i, dtype="<u4").tobytes() for i, w in enumerate(["", "walking", "talking", "walked", "talked", "wal", "é", "king"])}
    file = compile_words(ids)
    lexicon = Lexicon(file)
    words = [*ids, b"alking", b"w", b"walkingx", b"\xc3"]
    edges = np.cumsum([0, *map(len, words)])
    numbers = lexicon.find(np.frombuffer(b"".join(words), np.uint8), edges[:-1], edges[1:])
    assert [lexicon.word_ids(n).tobytes() for n in numbers[: len(ids)]] == list(ids.values()) and set(numbers[len(ids) :]) == {-1}
    assert len(lexicon.keys) < sum(len(w) + 1 for w in ids) - 12  # "alking" and "alked" are stored once


def test_digests_of_whole_tables(spark, odd):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = queries.read_table(spark, queries.table_path(odd, "documents")).select("doc_id", "text", "lang").collect()
    labels = queries.read_table(spark, queries.table_path(odd, "labels")).select("doc_id", "quality", "toxic").collect()
    want = set()
    for doc_id, text, _ in docs:
        n, form, output, before, inside = rearranged(doc_id, text)
        want.add((doc_id, n, form, before, inside, sha(output), sha(text or "")))
    assert set(map(tuple, queries.rearranged_documents(spark, odd).collect())) == want
    ids = {i: plain.encode(text or "", add_special_tokens=False).ids for i, text, _ in docs}
    want = {(i, len(ids[i]), sha(",".join(map(str, ids[i]))), sha(text or "")) for i, text, _ in docs}
    assert set(map(tuple, queries.encoded_documents(spark, odd).collect())) == want
    assert sorted(map(tuple, queries.filter_interactions(spark, odd).collect())) == removals(docs, {r[0]: r[1:] for r in labels})
