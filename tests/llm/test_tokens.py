"""Token counts and ids against the library that the model file belongs to."""

import sentencepiece

from panelcast.llm import piece_codec, token_counts
from panelcast.llm.pieces import model_path

# Made-up texts for the test, odd ones included.
TEXTS = ["", None, " ", "  a   b ", "Hello world, hello world.", "\x00q\n\n\t x", "<s> </s> <unk> <0x0A>", "a" * 3000, "é😀漢字 ﬁ Ǻ", "한국어 internationalization 12.5½ foo_bar ===> !!!"]


def _docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 7), (None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")


def test_counts_and_ids_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    counts = token_counts.count_tokens(_docs(spark), model_path(), limit=100).collect()
    encoded = piece_codec.encode_texts(_docs(spark), model_path())
    ids = {r["doc_id"]: r for r in encoded.collect()}
    assert len(counts) == len(TEXTS) + 2
    for row in counts:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        expected = library.encode(text) if text else []
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), len(expected), len(expected) > 100)
        assert ids[row["doc_id"]]["token_ids"] == expected and ids[row["doc_id"]]["round_trip"]
    texts = {r["doc_id"]: r["text"] for r in piece_codec.decode_texts(encoded, model_path()).collect()}
    assert all(texts[i] == (t or "") for i, t in enumerate(TEXTS))


def test_empty_table(spark):
    assert token_counts.count_tokens(_docs(spark).limit(0), model_path()).count() == 0
    assert piece_codec.encode_texts(_docs(spark).limit(0), model_path()).count() == 0
