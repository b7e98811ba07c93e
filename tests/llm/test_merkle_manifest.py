"""Merkle manifests against a plain version that holds all nodes in memory."""

import hashlib
import zlib

from pyspark.sql import functions as F

from panelcast.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest int, root int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [doc_id, source, lang, n_chars if n_chars is None else n_chars + more, text]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests):
    """The root, and for each leaf the siblings with the place of the node itself among the two."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        for path, i in zip(paths, at):
            path.append((i % 2, [d for k, d in enumerate(pairs[i // 2]) if k != i % 2]))
        at, level = [i // 2 for i in at], [_hash(*pair) for pair in pairs]
    return level[0], paths


def _expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {}
    for lang in names:
        members = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        built[lang] = (members, *_tree([_leaf(r) for r in members]))
    root, upper = _tree([built[lang][1] for lang in names])
    out = []
    for lang, above in zip(names, upper):
        members, subroot, paths = built[lang]
        for row, path in zip(members, paths):
            changed = row[0] is not None and row[4] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            folded = _leaf(row, 1 if changed else 0)
            for place, siblings in path + above:
                folded = _hash(*siblings, folded) if place else _hash(folded, *siblings)
            siblings = _hash(*(s for _, found in path + above for s in found))
            out.append((row[0], _leaf(row), subroot, root, siblings, folded, folded == root))
            assert (folded == root) != changed
    return out


def _audited(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    seventh = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    return [tuple(r) for r in merkle_manifest.audit_documents(docs, seventh, **settings).collect()]


def _key(row):
    return str(row[0]), row[1], row[4]


def test_manifest_equals_the_plain_version(spark):
    # Made-up rows: one large group, small ones, nulls in every column, repeated rows and repeated ids.
    rows = [(i, f"text {i} é", "aa" if i % 3 else "zz", None if i % 5 == 0 else "web", i) for i in range(150)]
    rows += [(500, "alone", "ünter", "s", 5), (501, None, None, "s", None), (502, "", None, "s", 0), (None, "no id", "aa", "s", 5), (7, "text 7 é", "aa", "web", 7), (7, "other", "aa", "web", 5)]
    expected = sorted(_expected(rows), key=_key)
    assert sorted(_audited(spark, rows), key=_key) == expected
    assert sorted(_audited(spark, rows, height=2), key=_key) == expected


def test_one_row_and_none(spark):
    row = (7, "only", "aa", "web", 4)
    (found,) = _audited(spark, [row])
    assert found[1] == found[2] == found[3] == _leaf(row) and found[4] == _hash("")
    assert _audited(spark, []) == []
