import collections
import random
import re

import pytest

from geotrend.llm.phrases import count_phrases, mine_collocations

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "doc_id bigint, phrase string, lang string, text string, n int"


def pieces_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered)]


def expected_counts(rows, longest):
    counts, totals = collections.Counter(), collections.Counter()
    for _, _, lang, text, _ in rows:
        for words in pieces_of(text):
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, longest + 1):
                    if i + k <= len(words):
                        counts[lang or "und", " ".join(words[i : i + k])] += 1
    return counts, totals


def expected_collocations(rows, longest, least):
    counts, totals = expected_counts(rows, longest)
    found = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) < 2 or a < least:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        longer = [f for (g, p), f in counts.items() if g == lang and f >= least and len(p) > len(phrase) and f" {phrase} " in f" {p} "]
        if not any(100 * f >= 80 * a for f in longer):
            found[lang, phrase] = (a, left, right, totals[lang], score)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    stock = ["New York", "new york city", "the", "a", "of the", "in the end", "x\x00y", "x", "\x01", "ab", "a b", "é", "ß ü", "one,two", "end."]
    texts = ODD_TEXTS + [rng.choice(" \t\n").join(rng.choice(stock) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += ["the " * 500, texts[20]]
    return [(i, "p", rng.choice(["en", "de", None]), text, 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("least", [1, 4, 30])
def test_equals_brute_force(spark, rows, least):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    counts, totals = expected_counts(rows, 4)
    got = count_phrases(docs, 4, least).collect()
    want = {key: n for key, n in counts.items() if n >= least} | {(lang, None): n for lang, n in totals.items()}
    assert len(got) == len(want) and {(r.lang, r.phrase): r.n for r in got} == want
    found = mine_collocations(docs, 4, least).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == expected_collocations(rows, 4, least)
    assert len(found) > 5


def test_many_ranges(spark, rows, monkeypatch):
    """Phrases go on across the ranges of the sorted keys, whose cuts may fall between keys that begin alike."""
    monkeypatch.setattr("geotrend.llm.phrases.RANGE_BYTES", 400)
    monkeypatch.setattr("geotrend.llm.phrases.SAMPLE_STEP", 1)
    counts, totals = expected_counts(rows, 4)
    got = count_phrases(spark.createDataFrame(rows, SCHEMA), 4, 10).collect()
    assert len(got) == len({(r.lang, r.phrase) for r in got})
    assert {(r.lang, r.phrase): r.n for r in got} == {k: n for k, n in counts.items() if n >= 10} | {(g, None): n for g, n in totals.items()}


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
