"""Finding licence notices by the share of word pairs they have in common with templates."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditorium.llm.columns import let

# Names under which licences are referred to, by identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"],
}
FORMS = ["Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "This work is licensed under the {}.",
         "This project is licensed under the {}."]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Sentences of licence texts and of the headers that licences ask for, by identifier.
SENTENCES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "MIT": [
        "Licensed under the MIT License. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "proprietary": ["All rights reserved."],
}


def usual_notices() -> dict[str, list[str]]:
    """Wordings by licence: short notices with its names, and sentences of its text and header."""
    found = {name: list(sentences) for name, sentences in SENTENCES.items()}
    for license_id, names in NAMES.items():
        found.setdefault(license_id, []).extend(form.format(name) for name in names for form in FORMS)
    for code, name in CREATIVE_COMMONS.items():
        found[f"CC-{code}-4.0"] = [
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    return found


TEMPLATES = usual_notices()
# Words of notices that are too common elsewhere to look for, "mit" in German.
COMMON_WORDS = set("0 a above all and any are as at be by for form free in is it its may mit of on or other that the this to under use "
                   "used which with without work you your".split())


_PARAGRAPH_END = r"\n(?:[^\p{L}\p{N}\n]*\n)+"


def word_pairs(passage: str) -> list[str]:
    """Distinct pairs of neighbouring words, in lower case and without punctuation."""
    words = re.findall(r"[^\W_]+", passage.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _pairs(passage: Column) -> Column:
    words = F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return let(words, lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b))))


def passages(text: Column) -> Column:
    """The text, its lines and paragraphs, and the sentences of each, every passage once.

    Lines without a letter or digit part paragraphs, so notices in comments
    have them too. Sentences may run over several lines.
    """
    lines = F.split(text, r"\n")
    line_sentences = F.split(text, r"(?<=[.!?])\s+|\n")
    paragraphs = F.split(text, _PARAGRAPH_END)
    sentences = F.split(text, rf"(?<=[.!?:])\s+|{_PARAGRAPH_END}")
    return F.array_distinct(F.concat(F.array(text), lines, line_sentences, paragraphs, sentences))


def required_words(templates: list[list[str]], min_dice: float) -> str:
    """Pattern that every text with a notice matches.

    A notice lacks at most a fixed number of its template's pairs. Where words
    take part in more pairs than that, at least one of them is there. Words
    asked for already come first, then those in most pairs; common ones last.
    """
    asked: set[str] = set()
    for pairs in sorted(templates, key=len):
        left = set(pairs)
        may_lack = len(pairs) - math.ceil(min_dice * len(pairs) / (2 - min_dice) - 1e-9)
        while len(pairs) - len(left) <= may_lack:
            weights = Counter(word for pair in left for word in set(pair.split()))
            word = max(weights, key=lambda w: (w not in COMMON_WORDS, w in asked, weights[w], len(w), w))
            asked.add(word)
            left = {pair for pair in left if word not in pair.split()}
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(asked))})(?![\p{{L}}\p{{N}}])"


def license_notices(docs: DataFrame, *, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = 0.8
                    ) -> DataFrame:
    """Licence notices in the texts of ``docs`` (doc_id, text).

    A whole text, paragraph, line or sentence is a notice when the Dice coefficient of
    its distinct word pairs with those of a template is at least
    ``min_dice``. That needs set sizes within a factor of each other, so
    passages are compared only with templates in that range. Where a passage
    resembles several licences, only the nearest counts, or all that are
    equally near.

    Returns one row per document, licence and distinct passage: doc_id,
    license, passage, dice (the best of the licence's templates). Texts that
    are null or empty have none. Repeated rows are scanned one by one, and
    other columns are left out.
    """
    known = [(name, word_pairs(wording)) for name, wordings in templates.items() for wording in wordings]
    known = [(name, pairs) for name, pairs in known if pairs]
    if not known:
        raise ValueError("no template has two words")
    factor = min_dice / (2 - min_dice)  # least ratio of the smaller set to the larger
    table = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(len(pairs)).alias("size"),
                               F.array(*map(F.lit, pairs)).alias("pairs")) for name, pairs in known))

    def compare(pairs: Column) -> Column:
        near = F.filter(table, lambda t: F.least(t["size"], F.size(pairs)) >= factor * F.greatest(
            t["size"], F.size(pairs)))
        scored = F.transform(near, lambda t: F.struct(
            t["license"], (2 * F.size(F.array_intersect(t["pairs"], pairs)) / (t["size"] + F.size(pairs))).alias("dice")))
        best = F.filter(scored, lambda s: s["dice"] >= min_dice)
        return F.filter(best, lambda s: ~F.exists(best, lambda o: o["dice"] > s["dice"]))

    required = required_words([pairs for _, pairs in known], min_dice)
    found_in = docs.filter(F.col("text").rlike(required)).select(
        "doc_id", F.explode(passages(F.col("text"))).alias("passage")).filter(F.col("passage").rlike(required))
    return found_in.select(
        "doc_id", "passage", F.explode(F.array_distinct(let(_pairs(F.col("passage")), compare))).alias("found")).select(
        "doc_id", "found.license", "passage", "found.dice")
