"""Licence notices in texts, found by comparing word pairs with known notices, with Spark functions alone."""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What sentences call each licence, and its short names.
NAMES = {
    "MIT": (["the MIT License", "the Expat License", "an MIT-style license"], ["MIT"]),
    "ISC": (["the ISC License"], ["ISC"]),
    "BSD": (["the BSD License", "a BSD-style license", "the 2-Clause BSD License", "the 3-Clause BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License", "the New BSD License"], ["BSD", "BSD-2-Clause", "BSD-3-Clause"]),
    "Apache-2.0": (["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache License v2.0", "the Apache 2.0 License"], ["Apache-2.0", "Apache License 2.0"]),
    "Apache": (["the Apache License", "the Apache Software License"], ["Apache"]),
    "MPL-2.0": (["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "the Mozilla Public License v2.0", "the MPL 2.0"], ["MPL-2.0"]),
    "EPL-2.0": (["the Eclipse Public License 2.0", "the Eclipse Public License v2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v. 2.0"], ["EPL-2.0"]),
    "EPL-1.0": (["the Eclipse Public License 1.0", "the Eclipse Public License v1.0", "the Eclipse Public License, version 1.0"], ["EPL-1.0"]),
    "BSL-1.0": (["the Boost Software License", "the Boost Software License 1.0", "the Boost Software License, Version 1.0"], ["BSL-1.0"]),
    "Zlib": (["the zlib License", "the zlib/libpng License"], ["Zlib"]),
    "Unlicense": (["the Unlicense"], ["Unlicense"]),
    "CC0-1.0": (["the CC0 1.0 Universal License", "the Creative Commons Zero v1.0 Universal License", "the CC0 1.0 Universal Public Domain Dedication"], ["CC0", "CC0-1.0"]),
}
for short, title, versions in [("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]), ("LGPL", "GNU Lesser General Public License", ["2.0", "2.1", "3.0"]), ("AGPL", "GNU Affero General Public License", ["1.0", "3.0"])]:
    NAMES[short] = ([f"the {title}", f"the GNU {short}", f"the {short}"], [short])
    for version in versions:
        v = version.removesuffix(".0")
        NAMES[f"{short}-{version}"] = (
            [f"the {name} {form}" for name in (title, f"GNU {short}", short) for form in dict.fromkeys([f"version {v}", f"v{v}", v, f"v{version}", version])] + [f"version {v} of the {title}", f"the {short}v{v}"],
            [f"{short}-{version}", f"{short}v{v}", f"{short} v{v}", f"{short} {v}"],
        )
for code, title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for version, scope in [("4.0", "International"), ("3.0", "Unported")]:
        NAMES[f"CC-{code}-{version}"] = ([f"a Creative Commons {title} {version} {scope} License", f"the Creative Commons {title} {version} License"], [f"CC {code} {version}", f"CC-{code} {version}"])


def _short_notices(names: list[str], short_names: list[str]) -> list[str]:
    """Usual short wordings, each with so many words of the name that the others alone do not resemble it."""
    notices = []
    for name in names:
        notices += [f"{start} {name}" for start in (["Licensed under", "Terms of"] if len(re.findall(r"\w+", name)) > 2 else ["Under"])]
        notices.append(f"OSI Approved :: {name.split(' ', 1)[1]}")
    for name in short_names:
        notices += [f"{start} {name}" for start in ("Licensed under", "Released under", "Distributed under", "License-Identifier:")]
        if name != "Apache-2.0":  # a web server's name and version would do
            notices.append(f"License: {name}")
        if name.isalnum():
            notices.append(f"{name} licensed")
    return notices


def _gnu_header(title: str, version: str) -> str:
    return f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."


#: Licence name and a notice that stands for it: standard headers and short wordings.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all-rights-reserved", "All rights reserved."),
    ("LGPL-3.0", _gnu_header("GNU Lesser General Public License", "3")),
    ("LGPL-2.1", _gnu_header("GNU Lesser General Public License", "2.1")),
    ("AGPL-3.0", _gnu_header("GNU Affero General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    *((licence, notice) for licence, names in NAMES.items() for notice in _short_notices(*names)),
]

#: What separates words, once letters are lower case.
BETWEEN = "[^a-z0-9]+"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, where ``value`` is worked out once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _word_pairs(text: str) -> list[str]:
    words = re.sub(BETWEEN, " ", text.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _sizes(pairs: int, dice: float) -> tuple[int, int]:
    """Fewest and most different word pairs of a run that can resemble a notice of so many pairs."""
    return math.ceil(pairs * dice / (2 - dice) - 1e-9), math.floor(pairs * (2 - dice) / dice + 1e-9)


def _known(notices: list[tuple[str, str]], dice: float) -> tuple[Column, list[str], int]:
    """The notices as an array of ``license, pairs, fewest, most``, word pairs of which every run that resembles a notice has one, and the most pairs of any run.

    A run can lack only so many pairs of a notice and still reach ``dice``.  One
    more than that are taken from each, those that the fewest licences use and
    the longest first, as they are rare in other texts.
    """
    spelled = [(name, pairs) for name, notice in notices if (pairs := _word_pairs(notice))]
    users: dict[str, set[str]] = {}
    for name, pairs in spelled:
        for pair in pairs:
            users.setdefault(pair, set()).add(name)
    rare = set()
    for _, pairs in spelled:
        lacking = len(pairs) - _sizes(len(pairs), dice)[0]
        rare.update(sorted(pairs, key=lambda p: (len(users[p]), -len(p), p))[: lacking + 1])
    known = []
    for name, pairs in spelled:
        fewest, most = _sizes(len(pairs), dice)
        known.append(F.struct(F.lit(name).alias("license"), F.split(F.lit(",".join(pairs)), ",").alias("pairs"), F.lit(fewest).alias("fewest"), F.lit(most).alias("most")))
    return F.array(*known), sorted(rare), max(_sizes(len(pairs), dice)[1] for _, pairs in spelled)


def _reach(beside: Column, expected: Column, dice: float) -> Column:
    """How many of the pairs ``beside`` a place belong to a run that has most of the ``expected`` ones and little else.

    A pair that the run has already changes nothing, as sets of pairs are compared.
    """
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"), F.lit(0.0).alias("best"), F.lit(0).alias("reach"))

    def reach(beside: Column) -> Column:
        def further(so_far: Column, pair: Column) -> Column:
            gain = F.when(F.array_position(beside, pair) <= so_far["n"], 0.0).when(F.array_contains(expected, pair), 2 - dice).otherwise(-dice)
            return _with(so_far["sum"] + gain, lambda t: F.struct(
                t.alias("sum"),
                (so_far["n"] + 1).alias("n"),
                F.greatest(t, so_far["best"]).alias("best"),
                F.when(t > so_far["best"], so_far["n"] + 1).otherwise(so_far["reach"]).alias("reach"),
            ))

        return F.aggregate(beside, start, further, lambda end: end["reach"])

    return _with(beside, reach)


def notices_in(text: str = "text", notices: list[tuple[str, str]] = NOTICES, dice: float = 0.8) -> Column:
    """Array of ``license, similarity`` for the runs of words, anywhere in a text, that resemble a notice.

    The similarity is the Dice coefficient of the sets of word pairs.  Runs are
    laid around each rare pair of a notice and reach as far to both sides as
    that brings them closer to it.  Notices that are too long for the text or
    for their run to reach ``dice`` are not compared.  Line breaks, comment
    marks and other words around or within a notice do not matter.  Where
    several notices fit, the one with the most pairs in common, less those that
    the run lacks, counts, so that a licence is not taken for another with a
    similar notice.
    """
    known, rare, longest = _known(notices, dice)
    stretch = 2 * longest  # runs that overlap have their rare pairs in one stretch of a text or in neighbouring ones

    def run_of(pairs: Column, at: Column, notice: Column) -> Column:
        def around(place: Column) -> Column:
            room = F.least(at, notice["most"]) - 1
            left = _reach(F.reverse(F.slice(pairs, at - room, room)), F.slice(notice["pairs"], F.lit(1), place - 1), dice)
            right = _reach(F.slice(pairs, at + 1, notice["most"] - 1), F.slice(notice["pairs"], place + 1, F.size(notice["pairs"])), dice)
            return F.struct((at - left).alias("start"), (at + right).alias("end"), notice.alias("notice"))

        return _with(F.array_position(notice["pairs"], pairs[at - 1]).cast("int"), around)

    def compared(pairs: Column, run: Column) -> Column:
        notice, words = run["notice"], F.slice(pairs, run["start"], run["end"] - run["start"] + 1)
        return _with(F.size(F.array_intersect(words, notice["pairs"])), lambda shared: F.struct(
            (2 * shared - F.size(notice["pairs"])).alias("weight"),
            (2.0 * shared / (F.size(F.array_distinct(words)) + F.size(notice["pairs"]))).alias("similarity"),
            notice["license"].alias("license"),
            run["start"].alias("start"),
            run["end"].alias("end"),
        ))

    def closest(pairs: Column, at: Column) -> Column:
        fitting = F.filter(known, lambda n: (n["fewest"] <= F.size(pairs)) & F.array_contains(n["pairs"], pairs[at - 1]))
        runs = F.filter(F.transform(fitting, lambda n: run_of(pairs, at, n)), lambda r: r["end"] - r["start"] + 1 >= r["notice"]["fewest"])
        alike = F.filter(F.transform(runs, lambda r: compared(pairs, r)), lambda m: m["similarity"] >= dice)
        return _with(alike, lambda ms: _with(F.array_max(ms), lambda best: F.filter(ms, lambda m: (m["weight"] == best["weight"]) & (m["similarity"] == best["similarity"]))))

    def found(pairs: Column) -> Column:
        def within(first: Column) -> Column:
            last = F.least(first + stretch - 1, F.greatest(F.size(pairs), F.lit(1)))
            places = F.filter(F.sequence(first, last), lambda i: F.get(pairs, i - 1).isin(rare))
            return F.array_distinct(F.flatten(F.transform(places, lambda at: closest(pairs, at))))

        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(stretch)), within)

    def not_outdone(stretches: Column) -> Column:
        def kept(matches: Column, i: Column) -> Column:
            def outdone(m: Column, near: Column) -> Column:
                return F.exists(near, lambda o: (o["weight"] > m["weight"]) & (o["start"] <= m["end"]) & (o["end"] >= m["start"]))

            def seen(m: Column) -> Column:
                return F.coalesce(F.array_contains(F.get(stretches, i - 1), m), F.lit(False))

            near = F.flatten(F.slice(stretches, F.greatest(i, F.lit(1)), F.lit(3)))
            return _with(near, lambda near: F.filter(matches, lambda m: ~seen(m) & ~outdone(m, near)))

        return F.flatten(F.transform(stretches, kept))

    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN, " ")), " ")
    pairs = _with(words, lambda w: F.zip_with(F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))
    return F.transform(_with(_with(pairs, found), not_outdone), lambda m: F.struct(m["license"].alias("license"), m["similarity"].alias("similarity")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, dice: float = 0.8) -> DataFrame:
    """Licences that each document names: ``doc_id, licenses, similarity, licensed``.

    ``licenses`` are sorted names, ``similarity`` is the best match or 0.  Null
    and empty texts name none.  Repeated rows give repeated results, a null id
    stays null, and other columns are ignored.  No row moves between tasks.
    """
    found = docs.select("doc_id", notices_in("text", notices, dice).alias("found"))
    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct("found.license")).alias("licenses"),
        F.coalesce(F.array_max("found.similarity"), F.lit(0.0)).alias("similarity"),
        (F.size("found") > 0).alias("licensed"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every text of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
