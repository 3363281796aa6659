"""Each operator against a brute-force version or an exact round trip, on small
tables with nulls, empty and long texts, ties, repeated rows and clashing columns.
All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import io
import os
import pathlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimfreq.llm import decontaminate, importance, line_dedup, lm_score, minhash, packing, toxicity, vector_dedup, warc, wavelet
from claimfreq.llm.components import connected_components, link_buckets
from claimfreq.llm.tokens import Encoder, read_tokenizer
from claimfreq.llm.workspace import Workspace
from claimfreq.sources.tables import checkpoint_dir

DOCS = "doc_id long, text string, lang string, doc string, node long, n long"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["Alpha", "beta", "Élan", "gamma7", "delta,", "eps", "zeta.", "eta", "theta", "iota"]) + str(rng.randrange(30)) for _ in range(n))


def frame(spark, texts, ids=None):
    rows = [(i if ids is None else ids[k], t, "en", "x", 1, 2) for k, (i, t) in enumerate(enumerate(texts))]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [sentence(rng, n) for n in (3, 12, 40, 80, 200, 200, 300)]
    near = [" ".join([*base[4].split()[:-k], *["other"] * k]) for k in (1, 3, 8, 20, 60)]
    return [*base, *near, base[3], base[3], None, "", "  \n ", "one", "ONE", "a\n\n b  c\t", "x" * 70_000, sentence(rng, 5000)]


def components(n, linked, ids):
    part = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if part[i] != part[j] and linked(i, j):
                    old, new = max(part[i], part[j]), min(part[i], part[j])
                    part = [new if p == old else p for p in part]
                    changed = True
    least = defaultdict(list)
    for p, i in zip(part, ids, strict=True):
        if i is not None:
            least[p].append(i)
    return [min(least[p], default=None) for p in part]


def shingles(text, k):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} - {()}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_documents(spark, texts, size):
    ids = [*range(len(texts) - 1), None]
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(frame(spark, texts, ids), size).collect()}
    sets = [shingles(t, size) for t in texts]
    parts = components(len(texts), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]), ids)
    assert got == {(i, len(s), p, i is not None and i == p) for i, s, p in zip(ids, sets, parts, strict=True)}
    kept = minhash.distinct_documents(frame(spark, texts, ids), size)
    assert kept.columns == ["doc_id", "text", "lang", "doc", "node", "n"]
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(str(i) for i, p in zip(ids, parts, strict=True) if i == p)


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(1)
    words = sentence(rng, 150).split()
    copies = [" ".join([*words[:k], f"new{k}", *words[k + 1 :]]) for k in range(150)] * 2
    got = minhash.near_duplicates(frame(spark, copies), 2).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 300


def test_short_near_copies_are_all_linked(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(3000) for n in (5, 4)]
    got = minhash.near_duplicates(frame(spark, texts), 1).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a long, b long")
    got = dict(map(tuple, connected_components(Workspace(spark, "chain"), links).collect()))
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_encoder_agrees_with_the_whole_text(texts):
    fast, end = Encoder(read_tokenizer()), (7).to_bytes(4, "little")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["a  b", " a", "a ", "\n\nx\n", "it's  o k", "a\0b c", "<|endoftext|> x", "tab\t tab", "a \n b", "日本 語", "𝒳 y\r\n z"]
    odd += ["end<|endoftext|>new", "a  <|endoftext|>  b <|endoftext|><|endoftext|>'s", "x <|endof", "text|> y", "<|endoftext|>"]
    want = [np.array(plain.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() + end for text in [*texts, *odd]]
    assert [fast.encode(text, 7) for text in [*texts, *odd]] == want
    assert fast.encode_all(pa.array([*texts, *odd]), 7) == want


def test_packing_places_every_token_once(spark, texts):
    docs = frame(spark, texts)
    pieces = packing.token_pieces(docs, read_tokenizer(), size=64).withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    packed = packing.pack(pieces, 64)
    rows = packed.collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    encoder = Encoder(read_tokenizer())
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i])
        assert b"".join(p[2] for p in parts) == encoder.encode(text, 2)
        assert [p[0] for p in parts] == list(range(len(parts))) and all(len(p[2]) == 256 for p in parts[1:])
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == sum(len(r.ids) for r in rows)
    assert packing.pack(pieces.limit(0), 64).collect() == []


def test_exact_fill_prefers_one_then_two_then_three_lengths():
    left = np.zeros(101, np.int64)
    left[[10, 20, 30, 35]] = 1
    assert packing.exact_fill(left, 30) == [30] and packing.exact_fill(left, 55) == [35, 20]
    assert sorted(packing.exact_fill(left, 60)) == [10, 20, 30] and packing.exact_fill(left, 70) == []
    assert packing.exact_fill(left, 20 + 20) == [30, 10]


def test_repeated_lines(spark):
    same = "This very long line is found in many documents of the corpus, again and again and again."
    close = same.replace("found", "found ").replace("again.", "AGAIN!")
    docs = [f"First own line of words here.\n{same}\n", f"{close}\nanother line that nobody else has at all\nshort one\n", f"{same}\n{same}", None, "", "short one\n"]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, docs)).collect()}
    assert got == {0: docs[0], 1: "another line that nobody else has at all\nshort one\n", 2: "", 3: None, 4: "", 5: docs[5]}


def test_a_changed_long_line_is_found(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    docs = [" ".join(words), " ".join([*words[:-1], "changed"])]
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, docs)).collect()} == {0: docs[0], 1: ""}


def edits(a, b):
    row = np.arange(len(b) + 1)
    letters, steps = np.array(list(b)), np.arange(len(b) + 1)
    for i, letter in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (letters != letter))
        row = np.minimum.accumulate(np.concatenate(([i], best)) - steps) + steps
    return row[-1]


def test_lines_with_one_changed_word(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghijklmnopqrst", k=rng.randrange(2, 10))) for _ in range(500)]
    docs = []
    for n in range(10, 51):
        line = rng.choices(words, k=n)
        at = rng.randrange(n)
        docs += [" ".join(line), " ".join([*line[:at], rng.choice(words), *line[at + 1 :]])]
    near = {(i, j) for i in range(len(docs)) for j in range(i) if 10 * edits(docs[i], docs[j]) <= max(len(docs[i]), len(docs[j]))}
    parts = components(len(docs), lambda i, j: (i, j) in near, range(len(docs)))
    assert len(near) > 35
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, docs)).collect()}
    assert got == {i: docs[i] if i == part else "" for i, part in enumerate(parts)}


def test_line_tables_are_small_and_dropped(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrst", k=7))
    docs = ["\n".join(" ".join(word() for _ in range(12)) for _ in range(10)) for _ in range(400)]
    folder = pathlib.Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("line-dedup-*"))
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame(spark, docs)).collect()} == dict(enumerate(docs))
    (own,) = set(folder.glob("line-dedup-*")) - before
    assert sum(f.stat().st_size for f in own.rglob("*.parquet") if f.is_file()) < sum(map(len, docs)) / 4


def test_contamination(spark, texts):
    w = texts[4].split()
    items = [(1, " ".join(w[20:45])), (2, "one"), (3, None), (4, "!!"), (10, " ".join(w[30:41]).upper().replace("É", "É")), (10, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for i, t in items:
        x = find(t)
        for a in range(max(len(x) - 9, 1) if x else 0):
            windows[tuple(x[a : a + 10])].add(str(i))
    want = set()
    for i, t in enumerate(texts):
        x, hit, found = find(t), set(), set()
        for k in {len(v) for v in windows}:
            for a in range(len(x) - k + 1):
                if own := windows.get(tuple(x[a : a + k])):
                    hit |= set(range(a, a + k))
                    found |= own
        want.add((i, len(x), len(hit), tuple(sorted(found)), bool(hit)))
    got = decontaminate.contamination(frame(spark, texts), benchmark).collect()
    assert {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got} == want
    clean = decontaminate.clean_documents(frame(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in want if not r[4]}
    assert decontaminate.clean_documents(frame(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_resampling_prefers_the_target(spark):
    rng = random.Random(5)
    good = [sentence(rng, 30) for _ in range(60)]
    junk = [" ".join(f"%%{rng.randrange(50)}" for _ in range(30)) for _ in range(20)]
    docs = frame(spark, [*good, *junk, None, ""])
    target = spark.createDataFrame([(i,) for i in [*range(20), None]], "doc_id long")
    got = importance.resample(docs, target, 0.7)
    assert got.count() == round(0.7 * 82) and got.where("doc_id between 60 and 79").isEmpty()


def test_largest_is_exact(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("v"))
    got = importance.largest(rows, "v", 1500).groupBy("v").count().collect()
    assert {r.v: r["count"] for r in got} == {6: 714, 5: 714, 4: 72}


def test_language_model_scores(spark):
    docs = ["a b a c", "a b", "b d", None, "a b", "nonsense " * 50]
    words = [(t or "").split() for t in docs]
    pairs = [Counter(zip(["<"] + w, w)) for w in words]
    total = sum(pairs, Counter())
    first, second = Counter(), Counter()
    for (a, b), n in total.items():
        first[a] += n
        second[b] += n
    for r in lm_score.scores(frame(spark, docs)).collect():
        own, own_first, own_second = pairs[r.doc_id], Counter(), Counter()
        for (a, b), n in own.items():
            own_first[a] += n
            own_second[b] += n
        others = sum(second.values()) - sum(own_second.values())
        want = sum(
            n * np.log((total[p] - n) / (first[p[0]] - own_first[p[0]]) if total[p] > n else 0.4 * max(second[p[1]] - own_second[p[1]], 0.5) / others)
            for p, n in own.items()
        )
        assert r.n_words == len(words[r.doc_id]) and (r.log_score == pytest.approx(want) if own else r.log_score is None)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randrange(5, 300)) for _ in range(600)]
    texts = [f"{t} vile{rng.randrange(9)} {t} nasty" if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = frame(spark, [*texts, None, "", "!!"])
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    network = toxicity.fit(docs, labels.where("doc_id < 400"))
    got = toxicity.score(docs, network).select("doc.doc_id", "score", "toxic").collect()
    right = [r.toxic == (r.doc_id % 4 == 0) for r in got if 400 <= r.doc_id < 600]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in got)
    assert not any(r.toxic for r in got if r.doc_id >= 600)
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 603


def test_archives_round_trip(spark):
    same, other = "<p>" + "same page " * 40, "<p>" + "é" * 200
    pages = [(5, "http://a/ b", same), (3, None, same), (9, "http://c", other), (4, "u", "tiny"), (2, "u", "tiny"), (7, "u", None), (None, "u", same)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {(r.page_id, r.record_type, r.refers_to, r.digest, r.payload_bytes) for r in warc.read_archives(spark, archives, range_bytes=97).collect()}
    want = set()
    for i, _, html in pages:
        data = (html or "").encode()
        again = html == same and i != 3
        want.add((i, "revisit" if again else "response", 3 if again else None, hashlib.sha256(data).hexdigest(), len(data)))
    assert got == want


def test_every_split_of_an_archive_gives_each_record_once():
    rng = random.Random(2)
    whole = []
    for i in range(30):
        data = rng.randbytes(rng.randrange(400)) + warc.MAGIC + b"not a member"
        packer = zlib.compressobj(0 if i % 2 else 6, zlib.DEFLATED, 31)
        text = warc.record("response", i, None, data, "", len(data), None, "2024-01-01T00:00:00Z")
        whole.append(packer.compress(text) + packer.flush())
    file = b"".join(whole)
    for step in (50, 333, 5000, len(file)):
        found = [warc.parse(x)["page_id"] for a in range(0, len(file), step) for x in warc.records(io.BytesIO(file), a, min(a + step, len(file)))]
        assert found == list(range(30))


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 8))
    near = base[:20] + rng.normal(size=(20, 8)) * 0.15
    rows = [x.tolist() for x in (*base, *near, *base[:3], base[0] * 7)]
    rows += [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0], [2.0, 4.0]]
    ids = [*range(len(rows))]
    usable = [bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for v in rows]
    def linked(i, j):
        if not (usable[i] and usable[j] and len(rows[i]) == len(rows[j])):
            return False
        a, b = np.array(rows[i]), np.array(rows[j])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    parts = components(len(rows), linked, ids)
    want = {(i, sum(linked(i, j) for j in ids if j != i), p, i == p) for i, p in zip(ids, parts, strict=True)}
    vectors = spark.createDataFrame(list(zip(ids, rows, strict=True)), "vec_id long, embedding array<double>")
    assert {tuple(r) for r in vector_dedup.near_duplicates(vectors).collect()} == want
    assert vector_dedup.near_duplicates(vectors.limit(0)).collect() == []


def test_vector_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_SIZE", 20)
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 4))
    vectors = np.concatenate((base, base + rng.normal(size=base.shape) * 0.1))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {i: int(n) - 1 for i, n in enumerate((units @ units.T >= 0.95).sum(1))}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in vector_dedup.near_duplicates(table, exact=True).collect()} == want
    found = {r.vec_id: r.n_links for r in vector_dedup.near_duplicates(table).collect()}
    assert sum(found.values()) >= 0.99 * sum(want.values())
    monkeypatch.setattr(vector_dedup, "NEAREST", 2)  # so few that links are missed, by both ends alike
    fewer = {r.vec_id: r.n_links for r in vector_dedup.near_duplicates(table).collect()}
    assert all(fewer[i] <= want[i] for i in want) and 0.8 * sum(want.values()) < sum(fewer.values()) and sum(fewer.values()) % 2 == 0


def test_wavelet_matrix_queries():
    tokens = np.random.default_rng(1).integers(0, 300, 1000).astype(np.uint32)
    ids, lengths, matrix = wavelet.open_shard(wavelet.shard_bytes([1, None, 3], [400, 0, 600], tokens))
    assert ids == [1, None, 3] and list(lengths) == [400, 0, 600] and (matrix.decode() == tokens).all()
    for at in (0, 63, 64, 999):
        assert matrix.access(at) == tokens[at]
    for token in (int(tokens[0]), int(tokens[500]), 299, 5000):
        places = np.flatnonzero(tokens == token)
        assert matrix.rank(token, 1000) == len(places) and matrix.rank(token, 500) == (places < 500).sum()
        assert [matrix.select(token, k) for k in range(len(places))] == places.tolist()


def test_binary_corpus_round_trip(spark, texts, monkeypatch):
    docs = frame(spark, texts, [*range(len(texts), 1, -1), 7])
    got = wavelet.read_corpus(spark, wavelet.write_corpus(docs, read_tokenizer())).collect()
    encoder, at = Encoder(read_tokenizer()), 0
    want = sorted((r.doc_id, encoder.encode(r.text, 0)) for r in docs.collect())
    assert sorted((r.doc_id, bytes(r.ids)) for r in got) == want
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id for r in sorted(got, key=lambda r: r.start)] == [i for i, _ in want]
    assert wavelet.read_corpus(spark, wavelet.write_corpus(docs.limit(0), read_tokenizer())).collect() == []


def test_damaged_archives_give_their_readable_records():
    whole = []
    for i in range(6):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        text = warc.record("response", i, None, random.Random(i).randbytes(300), "", 300, None, "2024-01-01T00:00:00Z")
        whole.append(packer.compress(text) + packer.flush())
    found = lambda file: [warc.parse(x)["page_id"] for x in warc.records(io.BytesIO(file), 0, len(file))]
    assert found(b"".join(whole)[:-20]) == [0, 1, 2, 3, 4]
    damaged = whole[2][:150] + bytes(100) + whole[2][250:]
    assert found(b"".join([*whole[:2], damaged, *whole[3:]])) == [0, 1, 3, 4, 5]


def test_columns_named_like_the_operators_own(spark):
    docs = spark.createDataFrame([(i, f"word{i % 5} text", "en", 1, 2, 3) for i in range(40)], "doc_id long, text string, lang string, toxic int, wanted int, labelled int")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) toxic")
    assert toxicity.score(docs, toxicity.fit(docs, labels)).count() == 40
    assert importance.resample(docs, labels.where("toxic = 1"), 0.5).count() == 20


def test_rows_without_words_all_stay(spark):
    docs = frame(spark, ["\n", "\n", "\t \r", "", None, "a b", "a b"], [1, 1, 2, 3, 4, 5, 5])
    assert sorted(r.doc_id for r in minhash.distinct_documents(docs).collect()) == [1, 1, 2, 3, 4, 5]


def test_large_bucket_is_shared_among_tasks_and_loses_no_link(spark):
    """The even and the odd of 600 nodes are linked among themselves, all in one bucket."""
    plans = []

    def confirm(pairs):
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return pairs.where("(b - a) % 2 = 0")

    members = spark.range(600).selectExpr("0L as bucket", "id as node", "1L as copies")
    few = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = link_buckets(Workspace(spark, "halves"), members, confirm).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", few)
    assert sorted(map(tuple, linked)) == [(i, i % 2) for i in range(600)]
    assert all(re.search(r"hashpartitioning\(bucket#\d+L, slice#\d+L", x) for x in plans)
