"""Each stage of the corpus pipeline, and all of them together, on made-up tables."""

import random

import corpus_pipeline
from panelcast.llm import piece_codec
from panelcast.llm.pieces import model_path

#: Columns of a user whose names the stages might use themselves.
OTHERS = {"_id": 1, "_key": 2, "_starts": 3, "_hits": 4, "_language": 5, "lang_pred": 6, "score": 7, "row": 8, "a.b": 9}
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{name}` int" for name in OTHERS)

ENGLISH = "the cat sat on the mat and then it went out of the house to look for the other cats that live in this street"
GERMAN = "der Hund lief durch den Garten und dann ging er aus dem Haus und suchte die anderen Hunde die in dieser Straße wohnen"
GREEK = "η γάτα κάθισε στο χαλί και μετά βγήκε από το σπίτι για να ψάξει τις άλλες γάτες που ζουν σε αυτόν τον δρόμο"
BENCHMARK = "which of these seven rivers flows north through the old capital city"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, None if text is None else len(text), *OTHERS.values()) for i, text, lang in rows], SCHEMA)


def _texts(docs):
    """Ids and texts, after a check that all other columns are as they were."""
    found = docs.collect()
    assert docs.columns == ["doc_id", "text", "lang", "n_chars", *OTHERS]
    for row in found:
        assert tuple(row)[4:] == tuple(OTHERS.values()) and row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    return sorted(((r["doc_id"], r["text"]) for r in found), key=str)


def _words(seed, count):
    rng = random.Random(seed)
    return [rng.choice(ENGLISH.split()) + rng.choice(["", "s", "ed"]) + str(rng.randrange(99)) for _ in range(count)]


def _check(spark, stage, rows, expected, sf_dir=None):
    docs = _docs(spark, rows)
    assert _texts(stage(spark, docs, sf_dir)) == sorted(expected, key=str)
    assert stage(spark, docs.limit(0), sf_dir).count() == 0


def test_unknown_languages_go(spark):
    rows = [(i, f"{(ENGLISH, GERMAN)[i % 2]} {i}", ("en", "de")[i % 2]) for i in range(20)]
    kept = [*rows, (30, "too short", None), (None, ENGLISH, None), (3, rows[3][1], "de")]
    _check(spark, corpus_pipeline.keep_known_languages, [*kept, (31, GREEK, None), (32, None, "en"), (33, "", "en"), (34, "12 + 3", None)], [r[:2] for r in kept])


def test_one_of_each_group_stays(spark):
    base = _words(1, 300)
    near = " ".join([*base[:150], "changed", *base[150:]])
    other = " ".join(_words(2, 50))
    rows = [(5, " ".join(base), "en"), (9, near, "en"), (7, other, "en"), (7, other, "en"), (None, other, "en"), (1, None, None), (2, "", "en"), (3, "", "en")]
    expected = [(5, rows[0][1]), (7, other), (None, other), (1, None), (2, ""), (3, "")]
    _check(spark, corpus_pipeline.keep_one_of_each_group, rows, expected)


def test_rows_that_share_an_id_leave_the_same_one(spark):
    rows = [(4, " ".join(_words(seed, 40)), "en") for seed in range(6)]
    results = {tuple(_texts(corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, order).repartition(n), None))) for n, order in ((1, rows), (3, rows[::-1]))}
    assert len(results) == 1 and len(next(iter(results))) == 1


def test_repeated_passages_are_cut(spark):
    shared, own = _words(3, 60), _words(4, 20)
    rows = [(1, " ".join(shared), "en"), (2, " ".join([*own, *shared, "end"]), "en"), (3, " ".join(shared), "en"), (4, " ".join(shared[:49]), "en"), (5, None, "en"), (None, " ".join(shared), "en")]
    expected = [(1, rows[0][1]), (2, " ".join([*own, "end"])), (4, rows[3][1]), (None, rows[0][1])]
    _check(spark, corpus_pipeline.cut_repeated_passages, rows, expected)


def _write_benchmark(spark, folder):
    spark.createDataFrame([("q1", BENCHMARK), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_benchmark_passages_are_cut(spark, tmp_path):
    _write_benchmark(spark, tmp_path)
    rows = [(1, f"He asked {BENCHMARK.upper()}, twice", "en"), (2, "clean  text", "en"), (3, BENCHMARK, "en"), (4, None, "en"), (2, "clean  text", "en")]
    _check(spark, corpus_pipeline.cut_benchmark_passages, rows, [(1, "He asked, twice"), (2, "clean  text"), (2, "clean  text")], str(tmp_path))


def test_all_stages(spark, tmp_path):
    _write_benchmark(spark, tmp_path)
    english = {i: f"{ENGLISH} {' '.join(_words(i, 60))}" for i in range(10, 20)}
    german = {i: f"{GERMAN} {' '.join(_words(i, 60))}" for i in range(20, 30)}
    rows = [(i, t, "en") for i, t in english.items()] + [(i, t, "de") for i, t in german.items()]
    rows += [(40, english[10], "en"), (41, GREEK, None), (42, f"{' '.join(_words(42, 80))} {BENCHMARK} end", "en"), (43, None, None)]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = piece_codec.decode_texts(corpus_pipeline.run(spark, str(tmp_path)), model_path()).collect()
    expected = english | german | {42: f"{' '.join(_words(42, 80))} end"}
    assert {r["doc_id"]: r["text"] for r in found} == expected and len(found) == len(expected)
    assert all(r["round_trip"] for r in found)
