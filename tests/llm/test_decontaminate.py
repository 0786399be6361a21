import random

from geotrend.llm import decontaminate
from geotrend.llm.decontaminate import ItemIndex, drop_contaminated, find_contamination, normalized

from tests.llm.conftest import ODD_TEXTS

DOCS = "item_id string, doc_id bigint, text string"
ITEMS = "doc_id int, item_id bigint, text string"


def distance_within(item, text):
    """Brute force: smallest edit distance of item to any part of text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_exactly_the_items_within_budget():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 6)))
    items = [(i, " ".join(word() for _ in range(rng.randint(5, 25)))) for i in range(12)]
    index = ItemIndex(items, 0.1)
    found = 0
    for _ in range(150):
        item = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(item))
            item[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "a"])
        text = normalized(" ".join([word(), word(), "".join(item), word()]))
        want = {i: d for i, t in items if (d := distance_within(t, text)) <= int(len(t) * 0.1)}
        assert {m[0]: m[1] for m in index.find(text)} == want
        found += len(want)
    assert found > 50


def test_tables(spark, monkeypatch):
    item = "Which of these words comes first in the made-up list?"
    texts = ODD_TEXTS + [f"x {item.upper()} y", item.replace(" ", "\n "), item[:20], "long " * 50_000 + item.replace("words", "wards")]
    docs = spark.createDataFrame([("", i, t) for i, t in enumerate(texts)] + [("", None, item)], DOCS)
    items = spark.createDataFrame([(0, 5, item), (0, 5, item), (1, 6, None), (1, 7, " "), (2, None, "an item without id")], ITEMS)
    hit = {None, len(ODD_TEXTS), len(ODD_TEXTS) + 1, len(ODD_TEXTS) + 3}
    for size in (decontaminate.BLOCK_BYTES, 40):  # in one block of items and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = find_contamination(docs, items).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(i, 5) for i in hit} and len(got) == len(hit)
        kept = drop_contaminated(docs, items)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - hit
    assert find_contamination(docs, items.limit(0)).count() == 0 and drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_contamination(docs.limit(0), items).count() == 0
