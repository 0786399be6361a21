import random

from geotrend.llm.substrings import remove_repeated_passages

from tests.llm.conftest import ODD_TEXTS

SCHEMA = "doc_id bigint, part string, text string, chunk int"


def expected(rows, window):
    """Brute force: judges each run of words by all runs before it."""
    order = sorted(rows, key=lambda r: (r[0] is None, r[0], r[2] is not None, r[2] or ""))
    seen, out = set(), []
    for doc_id, _, text, _ in order:
        words = [w for w in (text or "").replace("\x0b", " ").replace("\x0c", " ").translate({9: 32, 10: 32, 13: 32}).split(" ") if w]
        removed = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                removed.update(range(i, i + window))
            seen.add(run)
        out.append((doc_id, len(words), len(removed), " ".join(w for i, w in enumerate(words) if i not in removed)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(n)) for n in (3, 7, 12, 30)]
    texts = ODD_TEXTS + ["\n".join(rng.choice(passages + ["x", f"w{i}"]) for _ in range(rng.randint(1, 9))) for i in range(60)]
    texts += ["same words " * 40, texts[20], passages[3]]
    rows = [((i * 37) % 71 if i != 30 else None, "p", text, 1) for i, text in enumerate(texts)]
    rows += [rows[25], rows[26]]  # repeated rows
    for size in (300, 1 << 20):
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), 5, size).collect()
        want = expected(rows, 5)
        covered = [sum(e - s for s, e in r.removed) for r in got]
        key = lambda r: tuple((x is None, x) for x in r)
        assert sorted([(r.doc_id, r.n_words, c, r.kept_text) for r, c in zip(got, covered)], key=key) == sorted(want, key=key)


def test_intervals_are_maximal(spark):
    rows = [(1, "a b c d e f"), (2, "x a b c d e y b c d")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 3).orderBy("doc_id").collect()
    assert [tuple(x) for x in got[1].removed] == [(1, 6), (7, 10)] and got[1].kept_text == "x y"


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
