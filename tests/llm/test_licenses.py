"""Licence scan against a plain comparison of every passage with every template."""

import re
import textwrap

from auditorium.llm.licenses import TEMPLATES, license_notices, word_pairs

SCHEMA = "doc_id long, text string, license string"
APACHE = TEMPLATES["Apache-2.0"][1]
PAIRS = {name: [set(word_pairs(w)) for w in wordings] for name, wordings in TEMPLATES.items()}


def _slow(text, min_dice):
    found = {}
    paragraphs = re.split(r"\n(?:[\W_]*\n)+", text)
    across = [s for p in paragraphs for s in re.split(r"(?<=[.!?:])\s+", p)]
    for passage in {text, *text.split("\n"), *re.split(r"(?<=[.!?])\s+|\n", text), *paragraphs, *across}:
        pairs = set(word_pairs(passage))
        dice = {name: max(2 * len(pairs & known) / (len(pairs) + len(known)) for known in wordings) for name, wordings in PAIRS.items()}
        best = max(dice.values())
        if best >= min_dice:
            found |= {(name, passage): round(d, 9) for name, d in dice.items() if d == best}
    return found


def test_matches_brute_force(spark):
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0. And more text here.", APACHE, APACHE.upper(),
             APACHE.replace("you may", "one may").replace("copy", "print"), "all rights\treserved", "All rights reserved by us.",
             "Released under the MIT License.\nReleased under the MIT License.\nThis program is free software",
             "The licensed bar is under the tree.", "", "é",
             "/*\n * " + "\n * ".join(textwrap.wrap(APACHE, 40)) + "\n *\n * Other text: more\n of it.\n */", "word " * 50_000 + "\n" + APACHE]
    for min_dice in (0.5, 0.8, 1.0):
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(99, None, None)], SCHEMA)
        got = {(r.doc_id, r.license, r.passage): round(r.dice, 9) for r in license_notices(docs, min_dice=min_dice).collect()}
        assert got == {(i, *k): v for i, t in enumerate(texts) for k, v in _slow(t, min_dice).items()}


def test_empty_table_and_repeated_rows(spark):
    assert license_notices(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(1, "All rights reserved.", "x")] * 2, SCHEMA)
    assert license_notices(twice).count() == 2


def test_wrapped_notices_inside_long_documents(spark):
    texts = []
    for i, (name, wordings) in enumerate(TEMPLATES.items()):
        for lead in ("", "# ", " * "):
            wrapped = "\n".join(lead + line for line in textwrap.wrap(max(wordings, key=len), 50))
            texts.append((f"{name}|{i}{lead}", f"Some words come first.\n\n{lead}Copyright 2020 A. Person\n{lead}\n{wrapped}\n{lead}\nMore text.\n" * 2))
    found = license_notices(spark.createDataFrame(texts, "doc_id string, text string")).select("doc_id", "license").distinct().collect()
    assert {doc_id for doc_id, name in found if doc_id.split("|")[0] == name} == {doc_id for doc_id, _ in texts}


def test_short_notices(spark):
    notices = {"Licensed under the MIT License.": "MIT", "Licensed under the GNU General Public License v3.0.": "GPL-3.0",
               "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0"}
    docs = spark.createDataFrame(list(notices.items()), "text string, doc_id string")
    assert sorted((r.doc_id, r.license) for r in license_notices(docs).collect()) == sorted((v, v) for v in notices.values())
