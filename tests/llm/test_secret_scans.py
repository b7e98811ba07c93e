"""The secret scan against plain regular expressions, and automata against the standard library's."""

import hashlib
import random
import re

import pytest

from panelcast.llm import secret_scans
from panelcast.llm.automaton import compile_rules

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?-i:([A-Za-z0-9+/_.=-]+))""")


def _plain(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def _mixed_texts(count):
    """Made-up texts from parts of made-up secrets, in any order."""
    rng = random.Random(1)
    parts = ["token", "password", "PASSWD", "api_key", "apikey", "Secret", "=", ":", "'", '"', " ", "  ", "abc", "deadbeef", "AKIA", "ABCD1234", "0123456789ab", "é", "😀", "\n", "x.y-z", "_"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(count)]


def test_base_kinds_equal_plain_expressions(spark):
    texts = [*_mixed_texts(4000), "", None, "secret=" + "k" * 100_000, "token=secret:abcdefghijklmnop"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "f" * 16, 1)], "doc_id long, text string, secrets int")
    rows = secret_scans.find_secrets(docs, secret_scans.BASE_RULES).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "f" * 16 if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert [tuple(s) for s in row["secrets"]] == _plain(text)
    assert secret_scans.find_secrets(docs.limit(0)).count() == 0


def test_prefixed_kinds():
    # Made-up tokens that only look like real ones.
    samples = {
        "forge_token": "ghp_" + "a1B2" * 9,
        "chat_token": "xoxb-123456789012-abcDEF",
        "cloud_key": "AIza" + "Sy_-x" * 7,
        "payment_key": "sk_live_" + "4eC39H" * 4,
        "web_token": "eyJhbGciOi.eyJzdWIiOiIxMjM0NTY3ODkwIn0.dozjgNryP4J3jVmN",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
    }
    scanner = secret_scans.Scanner(secret_scans.RULES)
    for kind, token in samples.items():
        assert (kind, 5, 5 + len(token)) in scanner.spans(f"see: {token}, é")
        assert kind not in {s[0] for s in scanner.spans(f"see: {token[:12]}, é")}


def test_query_columns(spark, tmp_path):
    texts = {1: "é token: abcdefghijkl deadbeefdeadbeef", 2: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in secret_scans.document_secrets(spark, str(tmp_path)).collect()}
    spans = "assign:2:21,hex:22:38"
    assert rows[1][1:] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert rows[2][1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[a-c]{2,3}d|ab", "(ab|a)(bc)?"])
def test_automaton_accepts_what_the_expression_does(pattern):
    automaton, rng = compile_rules([pattern]), random.Random(2)
    for _ in range(2000):
        text, state = "".join(rng.choices("abcde", k=rng.randrange(1, 7))), 0
        for byte in text.encode():
            state = automaton.table[state + automaton.kinds[byte]]
        assert (state >= automaton.complete) == bool(re.fullmatch(pattern, text))
    with pytest.raises(ValueError):
        compile_rules(["a*"])
