import re

from quire.llm import licences

# Notices made up for the test.
NOTICES = [
    (50, "Licensed under CC BY-NC 4.0."),
    (51, "x " * 500 + "This work is licensed under the GNU General Public License, version 3. ALL RIGHTS RESERVED! all rights reserved"),
    (52, "Permission is hereby granted, free of charge, to any other person obtaining one copy of this software"),
    (53, "general license public; rights all reserved; ccé by; cc-by"),
    (54, "Licensed under the Apache License, Version 2.0"),
    (55, "the apache license plate"),
]


def plain_places(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [
        (k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words))
        if words[k : k + len(phrase.split())] == phrase.split()
    ]
    return words, found


def test_every_place_of_a_phrase_is_found(spark, texts, text_rows):
    docs = texts.select("doc_id", "text").union(spark.createDataFrame(NOTICES, "doc_id long, text string"))
    found = licences.find_licences(docs).collect()
    expected = []
    for doc, text, *_ in [*text_rows, *NOTICES]:
        words, places = plain_places(text)
        at = [k for k, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc, len(words), len(at), min(at, default=None), max(at, default=None), labels))
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected)
    labels = {r["doc_id"]: r["labels"] for r in found}
    assert [labels[k] for k in range(50, 56)] == ["cc-by,cc-by-nc", "gpl,reserved", "mit", "cc-by", "apache", ""]
    assert all(0 <= r["score"] <= 1 and bool(r["labels"]) == (r["score"] > 0) for r in found)


# Licence notices in the forms that people write, and near misses, made up for the test.
# Longer names hold the label of the shorter name inside them, as "cc by sa" does.
FORMS = [
    ("// SPDX-License-Identifier: MIT", "mit"),
    ("SPDX-License-Identifier: GPL-2.0-only", "gpl"),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os", "lgpl"),
    ("BSD 3-Clause License\n\nCopyright (c) 2020", "bsd"),
    ("MIT License\n\nCopyright (c) 2020", "mit"),
    ("This program is under the GNU GPL v3.", "gpl"),
    ("under the terms of the GNU Affero General Public License", "agpl,gpl"),
    ("Apache License\n Version 2.0, January 2004", "apache"),
    ("available under Apache-2.0 license", "apache"),
    ("under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by,cc-by-sa"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("A student of MIT lost her driving license", ""),
    ("the source and binary forms of numbers; a clause of the licence; the gnu grazes", ""),
    ("with or without fee, the museum is open", ""),
    ("in the creative commons room; the eclipse was public", ""),
]


def test_usual_forms_get_their_labels(spark):
    # Documents without licences make licence words rare, as in a real corpus.
    texts = [t for t, _ in FORMS] + ["the of and to in is for with this software any use free public"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in licences.find_licences(docs).collect()}
    assert [(t, found[k]) for k, (t, _) in enumerate(FORMS)] == FORMS
    assert not any(found[k] for k in range(len(FORMS), len(texts)))


def test_every_wording_is_found_among_other_words():
    index = licences.PhraseIndex.build({}, 100)
    for label, words, key, _ in licences._wordings():
        there = [(w.words, at) for w, at, _ in index.find([b"x"] * 7 + words + [b"y"] * 3)]
        assert (words, 7 + next(k for k in range(len(words)) if words[k : k + len(key)] == key)) in there


def test_empty_table(texts):
    assert licences.find_licences(texts.limit(0)).count() == 0
