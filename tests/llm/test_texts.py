"""Language, benchmark leaks, licences and toxicity on small texts, and web archives by round trip."""

import gzip
import random
import re
import textwrap

import corpus_pipeline
from panelcast.llm import decontamination, language_id, license_notices, toxicity, web_archive

# Made-up sentences for the test.
ENGLISH = "the house and the garden were quiet when they came back from the long walk through the woods"
GERMAN = "das haus und der garten waren ruhig als sie von dem langen weg durch den wald zurück kamen"


def _shuffled(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


def test_languages(spark):
    rows = [(i, _shuffled(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows + [(100, None, "en"), (101, "12 + 3!", None), (102, "", "de"), (None, ENGLISH, None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs.where("doc_id < 20"))
    for r in language_id.identify_languages(docs, profiles).collect():
        i = r["doc_id"]
        assert r["lang_pred"] == ("und" if i and i >= 100 else "en" if i is None or i % 2 else "de")
        assert 0 <= r["score"] <= 1
    nothing = language_id.learn_profiles(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_only_texts_in_unknown_languages_are_dropped(spark):
    # Made-up sentences for the test.
    unknown = [
        "Вчера вечером мы долго гуляли по старому городу и говорили о книгах",
        "Я люблю пить чай утром, а потом идти на работу",
        "Χθες το βράδυ περπατήσαμε στην παλιά πόλη και μιλήσαμε για βιβλία",
        "Μου αρέσει να πίνω τσάι το πρωί",
        "昨天晚上我们在老城里散步了很久谈论书籍",
        "我喜欢在早晨喝茶然后去上班因为天气很好",
        "مشينا مساء أمس طويلا في المدينة القديمة وتحدثنا عن الكتب",
        "أحب أن أشرب الشاي في الصباح",
        "나는 아침에 차를 마시는 것을 좋아합니다",
        "אני אוהב לשתות תה בבוקר",
    ]
    known = ["the walk through the garden", "der lange weg durch den wald", "Xyz!", "Ok.", "Чай"]
    rows = [(_shuffled(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows + [(t, None) for t in unknown + known + ["12 + 3!", None]], "text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["text"] for r in kept.where("lang is null").collect()) == sorted(known)
    assert kept.where("lang is not null").count() == len(rows)


def test_leaks(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(7, item), (10, "Short Item"), (11, None), (12, "...")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "before ONE two three four five six seven eight nine ten after"), (2, "one two three four five"), (3, "a short-item here"), (4, None), (5, ""), (None, item), (1, "clean")],
        "doc_id long, text string",
    )
    got = {(r["doc_id"], r["n_words"]): (r["n_hit"], r["n_items"], r["contaminated"]) for r in decontamination.measure_leaks(docs, benchmark).collect()}
    assert got == {(1, 12): (10, 1, True), (2, 5): (0, 0, False), (3, 4): (2, 1, True), (4, 0): (0, 0, False), (5, 0): (0, 0, False), (None, 11): (11, 1, True), (1, 1): (0, 0, False)}
    cut = [(r["doc_id"], r["text"]) for r in decontamination.remove_leaks(docs, benchmark).collect()]
    assert sorted(cut, key=str) == sorted([(1, "before after"), (2, "one two three four five"), (3, "a here"), (4, None), (5, ""), (None, ""), (1, "clean")], key=str)
    assert decontamination.measure_leaks(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_licenses(spark):
    docs = spark.createDataFrame([(1, "some code\nReleased under the MIT license\nmore"), (2, "the license of the house"), (3, None), (4, ""), (5, "\n\n".join(n for _, n in license_notices.NOTICES))], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in license_notices.scan_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: [], 5: sorted({n for n, _ in license_notices.NOTICES})}


def _commented(notice, mark="# ", width=60):
    """The notice as a comment block above code."""
    return "\n".join(["import os", "", *(mark + line for line in ["tool.py - counts words", "", *textwrap.wrap(notice, width), "", "See the manual."]), "print(os.name)"])


def test_licenses_among_other_words(spark):
    # Made-up texts around real notices.
    notices = {}
    for name, notice in license_notices.NOTICES:
        notices.setdefault(name, []).append(notice)
    cases = [
        (_commented(notices["GPL-3.0"][1]), ["GPL-3.0"]),
        (_commented(notices["GPL-2.0"][0], " * ", 40), ["GPL-2.0"]),
        (_commented("Copyright 2020 Acme Inc. " + notices["MIT"][1]), ["MIT"]),
        ("Copyright 2020 Acme Inc. All rights reserved.", ["all-rights-reserved"]),
        ("The tool counts words and lines. Released under the MIT License. It needs no settings and runs anywhere.", ["MIT"]),
        ("word " * 3000 + "Licensed under the Apache\n// License, Version 2.0 " + "word " * 3000 + "all rights reserved", ["Apache-2.0", "all-rights-reserved"]),
        ("Released under the MIT License. " * 3, ["MIT"]),
        ("All the rights of the house were reserved under the license of the town, version 2.0.", []),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: (r["licenses"], r["licensed"]) for r in license_notices.scan_licenses(docs).collect()}
    assert got == {i: (names, bool(names)) for i, (_, names) in enumerate(cases)}


def test_licenses_in_usual_wordings(spark):
    # Made-up texts around usual wordings.
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases = {
        "Licensed under the MIT License.": ["MIT"],
        "This project is released under the MIT License.": ["MIT"],
        "The code is available under the terms of the MIT license, see LICENSE.": ["MIT"],
        "License: MIT": ["MIT"],
        "License: Apache-2.0": ["Apache"],
        "Licensed under the GNU General Public License.": ["GPL"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "Distributed under the Apache License 2.0.": ["Apache-2.0"],
        '{"name": "tool", "license": "ISC"}': ["ISC"],
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        gnu.format("Lesser", "2.1"): ["LGPL-2.1"],
        gnu.format("Lesser", "3"): ["LGPL-3.0"],
        gnu.format("Affero", "3"): ["AGPL-3.0"],
        "This tool is licensed under the GNU General Public License v2.0.": ["GPL-2.0"],
        "The program is free software under the GNU GPL, version 3.": ["GPL-3.0"],
        "Released under the GNU Affero General Public License.": ["AGPL"],
        "It is licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This file is distributed under the 3-clause BSD license.": ["BSD"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": ["CC-BY-SA-4.0"],
        "This article is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at": ["EPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file.)": ["BSL-1.0"],
        "The library is released under the zlib license.": ["Zlib"],
        "This project is released under the terms of the town, version 2.0 of the house.": [],
        "SPDX-License-Identifier: Other-9": [],
        "He studied under MIT professors and wrote about Apache 2.0 as a web server.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in license_notices.scan_licenses(docs).collect()}
    assert {text: got[i] for i, text in enumerate(cases)} == cases


def _leaks_by_force(text, items, width=10):
    """Words, hit words and items with hits of a text, from comparing every window of every item with every place."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    words, hit, leaked = words_of(text), set(), set()
    for item, item_text in items:
        wanted = words_of(item_text)
        size = min(width, len(wanted))
        for window in (wanted[i : i + size] for i in range(len(wanted) - size + 1) if size):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == window:
                    hit.update(range(at, at + size))
                    leaked.add(item)
    return len(words), len(hit), len(leaked)


def test_leaks_equal_a_comparison_of_all_windows(spark):
    # Made-up items over few words, so that windows repeat within and across items and texts.
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choice(["a", "B", "é", "7"]) + rng.choice(["", "x"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 9, 10, 11, 25]) if i % 4 else 30)) for i in range(24)] + [(90, None), (91, ""), (92, "?!")]
    # Single words of the few would be found everywhere; one rare word stands for such items.
    items = [(i, text) for i, text in items if text is None or len(text.split()) != 1 or not text.isalnum()] + [(93, "Zebra")]
    texts = [None, "", "...", "zebra-zebra, ZEBRA"]
    for _ in range(40):
        parts = [some(rng.randrange(12))]
        for _, item in rng.sample(items[:12], 2):
            cut = (item or "").split()
            start = rng.randrange(len(cut) + 1)
            parts += [rng.choice([" ", ", ", "\n"]).join(cut[start : start + rng.randrange(5, 20)]), some(rng.randrange(6))]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.measure_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {i: _leaks_by_force(text, items) for i, text in enumerate(texts)}
    assert got == want
    assert 10 < sum(hit > 0 for _, hit, _ in want.values()) and any(hit == 0 < words for words, hit, _ in want.values())


def _licenses_by_force(text, notices, dice):
    """Licences of the runs that resemble a notice most, from comparing every run of words with every notice."""
    pairs_of = lambda t: [" ".join(p) for p in zip(t.split(), t.split()[1:])]
    pairs, matches = pairs_of(text), []
    for name, notice in notices:
        wanted, runs = set(pairs_of(notice)), []
        for start in range(len(pairs)):
            for end in range(start, min(start + 2 * len(wanted), len(pairs))):
                run = set(pairs[start : end + 1])
                shared = len(run & wanted)
                runs.append((2 * shared - dice * len(run), start, end, shared, len(run)))
        _, start, end, shared, size = max(runs)
        if 2 * shared >= dice * (size + len(wanted)):
            matches.append((2 * shared - len(wanted), start, end, name))
    return sorted({n for w, a, b, n in matches if not any(v > w and c <= b and d >= a for v, c, d, _ in matches)})


def test_licenses_equal_a_comparison_of_all_runs(spark):
    # Made-up notices of made-up words, with words put in, left out and set around them.
    rng = random.Random(5)
    notices = [(name, " ".join(f"{name}{i}" for i in range(size))) for name, size in [("a", 6), ("b", 12), ("c", 25), ("d", 40)]]
    texts = []
    for _ in range(60):
        words = []
        for name, notice in rng.sample(notices, 2):
            change = rng.choice([0, 0.03, 0.08, 0.15])
            words += ["x%d" % rng.randrange(10**6) for _ in range(rng.randrange(1, 9))]
            for word in notice.split():
                if rng.random() >= change:
                    words.append(word)
                if rng.random() < change:
                    words += ["y%d" % rng.randrange(10**6) for _ in range(rng.randrange(1, 5))]
        texts.append(" ".join(words))
    # Ten other words near the start of the longest notice still leave it alike.
    long = notices[3][1].split()
    texts.append(" ".join(long[:3] + [f"z{i}" for i in range(10)] + long[3:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in license_notices.scan_licenses(docs, notices).collect()}
    want = {i: _licenses_by_force(text, notices, 0.8) for i, text in enumerate(texts)}
    assert got == want
    assert want[60] == ["d"] and 20 < sum(map(len, want.values())) < 120


def test_a_long_notice_replaces_every_short_one_within_it(spark):
    # Made-up: 130 short notices that all lie within one long notice.
    words = [f"w{i}" for i in range(390)]
    notices = [(f"short{i}", " ".join(words[3 * i : 3 * i + 3])) for i in range(130)] + [("long", " ".join(words))]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:3] + ["other"] + words[300:303]))], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in license_notices.scan_licenses(docs, notices).collect()}
    assert got == {1: ["long"], 2: ["short0", "short100"]}


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(1)
    insults = ["blorp", "snarg", "frindle", "quab"]
    rows = []
    for i in range(600):
        words = rng.choices(ENGLISH.split(), k=60)
        bad = i % 4 == 0
        for at in rng.sample(range(60), rng.choice([2, 6]) if bad else 0):
            words[at] = rng.choice(insults)
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame(rows + [(1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.learn_severity(docs.where("doc_id < 400"))
    got = {r["doc_id"]: r for r in toxicity.rate_toxicity(docs, model).collect()}
    right = sum(got[i]["toxic"] == (i % 4 == 0) for i in range(400, 600))
    assert right >= 196 and not got[1000]["toxic"] and not got[1001]["toxic"]
    heavy = [got[i]["severity"] for i in range(400, 600, 4) if len(set(insults) & set(rows[i][1].split())) > 2]
    light = [got[i]["severity"] for i in range(400, 600, 4) if len(set(insults) & set(rows[i][1].split())) == 1]
    assert sum(heavy) / len(heavy) > sum(light) / max(1, len(light))


def test_archive_round_trip(spark, tmp_path):
    # Made-up pages for the test.
    rows = [(i, f"http://example.com/{i}?q=ä b", f"<p>page {i % 30}</p>\r\n\r\nWARC/1.1" * 20) for i in range(100)] + [(200, None, None), (201, "u", ""), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for name, parts in (("a", 1), ("b", 7)):
        folder = f"{tmp_path}/{name}"
        manifest = web_archive.write_archive(pages.repartition(parts), folder, shard_bytes=20_000, file_bytes=2_000)
        files.append(sorted((r["file"], r["sha256"]) for r in manifest.collect()))
        got = {r["page_id"]: r for r in web_archive.read_archive(spark, folder).collect()}
        last = {html or "": max((i for i, _, h in rows if (h or "") == (html or "") and i is not None), default=None) for _, _, html in rows}
        assert len(got) == len(rows)
        for i, _, html in rows:
            refers = last[html or ""] if last[html or ""] != i else None
            payload = (html or "").encode()
            assert (got[i]["payload_bytes"], got[i]["payload_digest"], got[i]["refers_to"]) == (len(payload), web_archive.payload_digest(payload), refers)
            assert got[i]["record_type"] == ("response" if refers is None else "revisit") and got[i]["html"] == (None if refers is not None else html or "")
    assert files[0] == files[1] and len(files[0]) > 5
    assert gzip.open(f"{tmp_path}/a/{files[0][0][0]}").read(8) == b"WARC/1.1"
    web_archive.write_archive(pages.limit(0), f"{tmp_path}/none")
    assert web_archive.read_archive(spark, f"{tmp_path}/none").count() == 0
