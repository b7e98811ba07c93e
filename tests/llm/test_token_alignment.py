"""Alignment of two tokenizers against a plain version over the libraries' own tokens."""

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from panelcast.llm import token_alignment
from panelcast.llm.pieces import model_path

BYTE_LEVEL = model_path("byte_bpe_50k.json")
# Made-up texts for the test, odd ones included.
TEXTS = ["Hello world, hello  world.", "internationalization of 12.5½ foo_bar ===> !!!", "", None, " ", "é😀漢字 ﬁ Ǻ́", "<|endoftext|> <s> </s> <0x0A>", "▁is no space", "\n\n\t x\r\n", "한국어 don't DON'T", "a" * 3000, "the cat sat on the mat " * 400]


def _tokens():
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=model_path())
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}

    def of_b(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    return lambda t: (
        [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + t, add_special_tokens=False).ids],
        [(i, of_b(i)) for i in b.encode(t)],
    )


def _spans(tokens):
    ends = np.cumsum([len(s) for _, s in tokens]).tolist()
    return [(i, start, end) for (i, _), start, end in zip(tokens, [0, *ends], ends)]


def _expected(texts):
    tokens, counts, linked, out = _tokens(), Counter(), [], []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        if not text or any(b"".join(s for _, s in side) != (" " + text).encode() for side in (a, b)):
            out.append((0, 0, 0, 0, ""))
            linked.append([])
            continue
        a, b = _spans(a), _spans(b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = "; ".join("|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)).replace("; ", ";")
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        linked.append(links)
        out.append((len(a), len(b), len(cuts), len(links), hashlib.sha256(groups.encode()).hexdigest()))
    highest = Counter()
    for (_, j), count in counts.items():
        highest[j] = max(highest[j], count)
    return [(*row, sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)) for row, links in zip(out, linked)]


def _found(row):
    return tuple(row[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"))


def test_alignment_equals_the_plain_version(spark):
    texts = [*TEXTS, TEXTS[0], "no id"]
    ids = [*range(len(TEXTS)), 0, None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, run string, place int").repartition(5)
    rows = token_alignment.align_tokenizers(docs, BYTE_LEVEL, model_path()).collect()
    assert sorted((str(r["doc_id"]), _found(r)) for r in rows) == sorted((str(i), e) for i, e in zip(ids, _expected(texts)))
    assert token_alignment.align_tokenizers(docs.limit(0), BYTE_LEVEL, model_path()).count() == 0


def test_lists_are_merged_in_rounds(spark):
    """More lists than one task merges, so that sums go through several rounds."""
    lists = [(np.arange(i % 7, 50, 3), np.full(len(range(i % 7, 50, 3)), i)) for i in range(300)]
    rows = [(0, i % 100, bytearray(token_alignment._compressed(pairs, pairs * 0, links))) for i, (pairs, links) in enumerate(lists)]
    (row,) = token_alignment.count_pairs(spark.createDataFrame(rows, "part int, grp long, data binary"), 100).collect()
    expected = Counter()
    for pairs, links in lists:
        expected.update(dict(zip(pairs.tolist(), links.tolist())))
    pairs, totals = token_alignment._arrays(bytes(row["data"]))
    assert pairs.tolist() == sorted(expected) and totals.tolist() == [expected[p] for p in sorted(expected)]
