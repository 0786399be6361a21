import hashlib
import itertools
import random
import re

from geotrend.llm.turn_repair import cheapest_edits, edited_turns, repair_conversations, repair_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
SOUND = re.compile(r"(s?(ua)+)?")


def by_trying_all(marks):
    """Tries all edits up to two inserts around each turn."""
    best = None
    choices = [["D"] if m == "-" else ["D", "K", "Ru", "Ra"] for m in marks]
    gaps = ["", "u", "a", "ua", "au"]
    for edits in itertools.product(*choices):
        for inserts in itertools.product(gaps, repeat=len(marks) + 1):
            roles, audit, cost = inserts[0], "I" * len(inserts[0]), 2 * len(inserts[0])
            for mark, edit, more in zip(marks, edits, inserts[1:]):
                roles += {"D": "", "K": mark.lower()}.get(edit, edit[1:]) + more
                audit += edit[0] + "I" * len(more)
                cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (edit != "D" and mark.isupper()) + 2 * len(more)
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def test_cheapest_edits_equal_all_edits():
    for n in range(4):
        for marks in itertools.product("suaoSUA-", repeat=n):
            if n < 3 or random.Random(str(marks)).random() < 0.1:
                assert cheapest_edits("".join(marks)) == by_trying_all("".join(marks)), marks


def test_edited_turns_are_sound():
    rng = random.Random(7)
    for _ in range(300):
        marks = "".join(rng.choice("ssuuuuaaaaoSUA-") for _ in range(rng.randint(0, 300)))
        _, audit = cheapest_edits(marks)
        roles = [marks[p].lower() if role is None else role[0] for p, role in edited_turns(marks, audit)]
        assert SOUND.fullmatch("".join(roles)) and len(audit.replace("I", "")) == len(marks)


def test_long_conversation():
    cost, audit = cheapest_edits("ua" * 100_000 + "a" + "-" * 1000)
    assert cost == 2 + 3000 and audit.count("K") == 200_001


def test_reports_and_repaired_turns(spark):
    # Made-up chat turns with every kind of fault.
    rows = [
        (1, 0, "system", "Be kind.", "x"),
        (1, 1, "user", "Hello?", "x"),
        (1, 1, "user", "Hello?", "x"),
        (1, 4, "assistant", "Hi", "x"),
        (1, 5, "assistant", " \t", "x"),
        (2, None, None, "Who is it?", "x"),
        (2, None, "assistant", None, "x"),
        (None, 3, "user", "Alone!\n", "x"),
        (3, 1, "tool", "", "x"),
    ]
    reports, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert got == {
        1: (2, 1, 1, 1, 2, 7, "KKDKD"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
        3: (0, 1, 0, 0, 0, 3, "D"),
    }
    turns = sorted((r.conv_id or 0, r.place, r.role, r.text) for r in repaired.collect())
    assert turns == [
        (0, 0, "user", "Alone!\n"),
        (0, 1, "assistant", ""),
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi"),
    ]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests[1] == sha("system:Be kind.\nuser:Hello?\nassistant:Hi")
    assert digests[None] == sha("user:Alone!\n\nassistant:") and digests[3] == sha("")


def test_empty_table(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []
