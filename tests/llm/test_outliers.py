import random
import re

from geotrend.llm.outliers import drop_low_quality, judge_quality, text_statistics

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "n_words string, doc_id bigint, text string, lang string, source string"


def statistics(text):
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice(["a", "b", "c#", "é\n", "<d>"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    rows = [("", i, t, None, None) for i, t in enumerate(texts)]
    got = text_statistics(spark.createDataFrame(rows, SCHEMA).drop("n_words")).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(texts[r.doc_id]), repr(texts[r.doc_id])


def test_rejects_outliers_and_keeps_ordinary_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(int(rng.lognormvariate(5, 0.8)) + 12)) for _ in range(600)]
    junk = [" ".join(word() + "$%&" for _ in range(150)) for _ in range(60)]
    rows = [("", i, t, "en", "a" if i % 3 else None) for i, t in enumerate(good + junk)]
    rows += [("", None, "too short", None, "b"), ("", 3, good[3], "en", None), ("", 5, None, "en", "a"), ("", 900, "same words here again " * 20, "en", "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    verdicts = judge_quality(docs).collect()
    assert len(verdicts) == len(rows)
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(5), *range(6, 600), 3, 5])
    assert judge_quality(docs.limit(0)).collect() == [] and drop_low_quality(docs.limit(0)).collect() == []


def mixed(n_good, n_junk, seed):
    """Ordinary texts, then texts full of symbols; all made up."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9)))
    good = [" ".join(word() for _ in range(int(rng.lognormvariate(5, 0.8)) + 12)) for _ in range(n_good)]
    return good + [" ".join(word() + rng.choice(["$%&", "#", "|", "<>"]) for _ in range(rng.randint(50, 250))) for _ in range(n_junk)]


def test_junk_in_two_fifths_of_a_source_is_rejected(spark):
    rows = [("", i, t, "en", "a") for i, t in enumerate(mixed(300, 200, 3))]
    assert sorted(r.doc_id for r in drop_low_quality(spark.createDataFrame(rows, SCHEMA)).collect()) == list(range(300))


def test_texts_of_small_groups_are_judged(spark):
    small = [("", 1000 + i, t, "fr", "b" if i % 2 else "c") for i, t in enumerate(mixed(40, 8, 5))]
    rows = [("", i, t, "en", "a") for i, t in enumerate(mixed(300, 0, 4))] + small
    docs = spark.createDataFrame(rows, SCHEMA)
    verdicts = judge_quality(docs).collect()
    assert all(r.distance is not None for r in verdicts)
    assert sorted(r.doc_id for r in verdicts if not r.kept) == list(range(1040, 1048))


def test_tables_of_numbers_are_rejected(spark):
    rng = random.Random(6)
    table = lambda: "\n".join(" | ".join(str(rng.randint(0, 999)) for _ in range(6)) for _ in range(rng.randint(10, 40)))
    rows = [("", i, t, "en", "a") for i, t in enumerate(mixed(300, 0, 7) + [table() for _ in range(20)])]
    assert sorted(r.doc_id for r in drop_low_quality(spark.createDataFrame(rows, SCHEMA)).collect()) == list(range(300))
