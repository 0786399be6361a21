import re

from geotrend.llm.licenses import NAMES, NOTICES, PHRASES, find_licenses

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "label string, doc_id bigint, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_equals_brute_force(spark):
    notices = list(NOTICES)
    texts = ODD_TEXTS + [
        "CC BY, cc-by.\nALL rights\nreserved all rights",
        "reserved",
        *(f"é words {n.title()}. more words" for n in notices),
        *(" ".join(n.split()[1:]) for n in notices),
        *(" ".join(n.split()[::-1][: len(n.split()) * 8 // 10]) for n in notices),
        *("\n".join(n.split()) for n in notices[:2]),
        "the of a in under license " * 5000 + notices[0],
    ]
    docs = spark.createDataFrame([("x", i, t) for i, t in enumerate(texts)] + [("x", None, "cc by")], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in find_licenses(docs).collect()}
    assert [tuple(p) for p in got.pop(None).phrases] == [("cc-by", 0)]
    for i, text in enumerate(texts):
        all_words = words(text)
        places = [
            (PHRASES[p], k) for k in range(len(all_words)) for p in PHRASES if all_words[k : k + len(p.split())] == p.split()
        ]
        assert (got[i].n_words, [tuple(p) for p in got[i].phrases]) == (len(all_words), places), text
        want = {}
        lines = [words(line) for line in lower(text).split("\n")]
        for notice, label in NOTICES.items():
            length = len(notice.split())
            for block in lines + [all_words[k : k + length] for k in range(len(all_words))]:
                share = len(set(notice.split()) & set(block)) / len(set(notice.split()))
                if share >= 0.8 and set(notice.split()) & set(NAMES) <= set(block):
                    want[label] = max(share, want.get(label, 0))
        assert {n.label: n.containment for n in got[i].notices} == want, text
    assert find_licenses(docs.limit(0)).collect() == []


def test_wrapped_notices_are_found(spark):
    texts = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mit": "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and associated",
    }
    docs = spark.createDataFrame([("", i, t) for i, t in enumerate(texts.values())], SCHEMA)
    found = {r.doc_id: [n.label for n in r.notices] for r in find_licenses(docs).collect()}
    assert found == {i: [label] for i, label in enumerate(texts)}


def test_similar_notices_keep_their_own_labels(spark):
    labels = {
        "Released under the Apache license": ["apache"],
        "Released under the BSD license": ["bsd"],
        "Released under the Zlib license": [],
        "licensed under CC BY 4.0": [],
        "subject to the terms of the Eclipse Public License": ["epl"],
        "licensed under the Lesser General Public License": [],
        "released under the license of MIT,\nthe school": ["mit"],
    }
    docs = spark.createDataFrame([("", i, t) for i, t in enumerate(labels)], SCHEMA)
    found = {r.doc_id: [n.label for n in r.notices] for r in find_licenses(docs).collect()}
    assert found == dict(enumerate(labels.values()))
