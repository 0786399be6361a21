import random

import numpy as np
from pyspark.sql import functions as F

from geotrend.llm import language
from geotrend.llm.language import ByteTagger, identify_language, train_language_model

SCHEMA = "score string, doc_id bigint, text string, lang string"
# Made-up languages: words from different syllables.
SYLLABLES = {"aa": ["the", "ing", "er", "wh", "ou"], "bb": ["ñe", "lla", "ció", "os", "ue"], "cc": ["ich", "ung", "ü", "ber", "sch"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_derivatives_equal_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger(["x", "y", "z"])
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    text, mask = rng.integers(0, 5, (6, 4)).astype(np.uint8), np.ones((6, 4))
    mask[4:, 1] = 0
    label = np.array([0, 1, 2, 1])
    _, slopes = model.gradients(text, mask, label)
    for name, slope in slopes.items():
        weight = model.weights[name]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for change in (1e-2, -2e-2):
            weight[at] += change
            losses.append(model.gradients(text, mask, label)[0])
        weight[at] += 1e-2
        assert np.isclose((losses[0] - losses[1]) / 2e-2, slope[at], rtol=0.02, atol=1e-4), name


def test_held_out_accuracy_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_STEPS", 120)
    rng = random.Random(4)
    langs = [rng.choice("abc") * 2 for _ in range(300)]
    rows = [("", i, made_up(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(langs)]
    odd = [None, "", " 12 !", "the " * 60_000, "the"]
    docs = spark.createDataFrame(rows + [("", 900 + i, t, None) for i, t in enumerate(odd)] + [("", None, "thing", "aa")], SCHEMA)
    model = train_language_model(docs.where("doc_id < 150 or doc_id is null"), 40)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert len(got) == 306
    assert np.mean([got[i][0] == langs[i] for i in range(150, 300)]) > 0.97
    assert [got[900 + i] for i in range(3)] == [("und", 0.0)] * 3 and got[903][0] == got[904][0] == "aa"
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).collect() == []


def test_long_texts_are_sampled_from_all_places(spark):
    text = "".join(f"{i:05d}" for i in range(2000))
    rows = spark.createDataFrame([(text,), ("short",)], "text string").select(language._spread_sample(F.col("text")).alias("s")).collect()
    parts = rows[0].s.split("\n")
    assert rows[1].s == "short" and len(parts) == 6 and {len(p) for p in parts} == {250}
    assert text.startswith(parts[0]) and text.endswith(parts[-1]) and all(p in text for p in parts)
