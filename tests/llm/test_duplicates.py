"""Near-duplicates, repeated passages and close vectors against brute force."""

import hashlib
import random

import numpy as np

from panelcast.llm import near_duplicates, repeated_passages, vector_duplicates


def _components(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def _texts():
    """Made-up texts: random words, copies with more and more edits, exact copies, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(200)]
    texts = {i: " ".join(word() for _ in range(120)) for i in range(1, 20)}
    for i in range(20, 60):
        copy = list(base)
        for at in rng.sample(range(200), i // 6):
            copy[at] = word()
        texts[i] = " ".join(copy)
    texts |= {60: texts[5], 61: texts[5].upper(), 62: texts[1] + " " + " ".join(base[:70]), 63: "", 64: None, 65: "two words", 66: "two  words", 67: " \n\t"}
    return texts


def test_near_duplicates(spark):
    texts = _texts()
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()}
    expected = _components(sets, lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(5, texts[5], "x"), (None, texts[5], "x")], "doc_id long, text string, component_id string")
    rows = near_duplicates.group_near_duplicates(docs, width=3, percent=85).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), expected[r["doc_id"]], expected[r["doc_id"]] == r["doc_id"])
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    texts = {i: t for i, t in _texts().items() if 20 <= i < 60}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.group_near_duplicates(docs, 3, 85).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    assert {tuple(r) for r in near_duplicates.group_near_duplicates(docs, 3, 85).collect()} == whole


def test_repeated_passages(spark):
    texts, length = _texts(), 20
    words = {i: (t or "").split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    docs = spark.createDataFrame(list(texts.items()) + [(None, texts[5])], "doc_id long, text string")
    rows = repeated_passages.measure_repeats(docs, length).collect()
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeats(docs, length).collect()}
    assert len(rows) == len(texts) + 1
    for r in rows:
        w = words.get(r["doc_id"], words[5])
        keep = [True] * len(w)
        for at in range(len(w) - length + 1) if r["doc_id"] is not None else ():
            if first[tuple(w[at : at + length])] < r["doc_id"]:
                keep[at : at + length] = [False] * length
        left = [x for x, k in zip(w, keep) if k]
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(w), len(w) - len(left), hashlib.sha256(" ".join(left).encode()).hexdigest())
        assert (cut[r["doc_id"]] or "").split() == left
    assert repeated_passages.measure_repeats(docs.limit(0)).count() == 0


def test_close_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 32))
    vectors = [c + rng.standard_normal(32) * 0.1 for c in centres for _ in range(12)] + [centres[0] * 2] * 5
    rows = [(i, (i % 2) * 3, [float(x) for x in v]) for i, v in enumerate(vectors)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows))[None, :] % 2)
    expected = _components(range(len(rows)), lambda a, b: near[a, b])
    odd = [(1000, 0, None), (1001, 0, [0.0] * 32), (1002, None, rows[0][2]), (1003, 0, [float("nan")] * 32), (1004, 0, [None] * 32), (None, 0, rows[0][2])]
    monkeypatch.setattr(vector_duplicates, "LEAF", 40)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 25)
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, label int, vector array<double>")
    got = vector_duplicates.link_vectors(table).collect()
    assert len(got) == len(rows) + len(odd) + 1
    for r in got:
        i = r["vec_id"]
        if i is None or i >= 1000:
            assert (r["n_links"], r["component_id"], r["kept"]) == (0, i, True)
        else:
            assert (r["n_links"], r["component_id"], r["kept"]) == (near[i].sum() - 1, expected[i], expected[i] == i)
    assert vector_duplicates.link_vectors(table.limit(0)).count() == 0
