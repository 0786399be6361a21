"""Benchmark items found in training texts, with a bounded number of edits.

An item with an error budget of k edits is cut into k + 1 pieces. However the edits fall, one
piece stays whole, so an exact search for all pieces (Aho-Corasick) misses no match. Each hit
fixes where in the text the item may lie, and Myers' bit-parallel edit distance decides.

The items are a given test set. They are sent to the tasks in blocks of bounded size, and the
texts are scanned once per block, so a large test set costs time and not memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tokens import text_slices

EDITS_PER_CHARACTER = 0.05
BLOCK_BYTES = 8 << 20

MATCH_SCHEMA = "doc_id bigint, item_id bigint, distance int, start int, end int"


def normalized(text: str | None) -> str:
    """Lower case, with single blanks between words."""
    return " ".join((text or "").lower().split())


def myers_search(pattern_bits: dict[str, int], length: int, text: str, budget: int) -> tuple[int, int] | None:
    """Smallest edit distance of the pattern to any part of text, and where that part ends; None beyond budget.

    pattern_bits has, per character, the bits of its places in the pattern.
    """
    mask, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance, best = mask, 0, length, None
    for end, letter in enumerate(text, 1):
        same = pattern_bits.get(letter, 0)
        across = (((same & up) + up) ^ up) | same | down
        plus, minus = down | ~(across | up) & mask, up & across
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
        plus, minus = plus << 1 & mask, minus << 1 & mask
        same |= down
        up, down = minus | ~(same | plus) & mask, plus & same
        if distance <= budget and (best is None or distance < best[0]):
            best = distance, end
    return best


class ItemIndex:
    """Finds the items of one block in normalized texts."""

    def __init__(self, items: list[tuple[int, str]], edits_per_character: float):
        self.items = [(item_id, text) for item_id, raw in items if (text := normalized(raw))]
        self.budgets = [int(len(text) * edits_per_character) for _, text in self.items]
        places = defaultdict(list)
        for k, ((_, text), budget) in enumerate(zip(self.items, self.budgets)):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                places[text[a:b]].append((k, b))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()
        self.bits: dict[int, dict[str, int]] = {}

    def _bits(self, k: int) -> dict[str, int]:
        if k not in self.bits:
            bits = defaultdict(int)
            for place, letter in enumerate(self.items[k][1]):
                bits[letter] |= 1 << place
            self.bits[k] = dict(bits)
        return self.bits[k]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, distance, start, end) of each item's closest match, the first of equal ones."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        if not self.items:
            return []
        for last, found in self.automaton.iter(text):
            for k, piece_end in found:
                item, budget = self.items[k][1], self.budgets[k]
                begin = last + 1 - piece_end
                if k in best and best[k][0] == 0 or tried.get(k) == begin:
                    continue
                tried[k] = begin
                if begin >= 0 and text.startswith(item, begin):
                    best[k] = 0, begin, begin + len(item)
                    continue
                a = max(0, begin - budget)
                match = myers_search(self._bits(k), len(item), text[a : begin + len(item) + budget], budget)
                if match and (k not in best or match[0] < best[k][0]):
                    best[k] = match[0], max(0, a + match[1] - len(item)), a + match[1]
        return [(self.items[k][0], *found) for k, found in sorted(best.items())]


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that each fit a task's memory."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for b in range(blocks):
        rows = items.where(F.col("text").isNotNull() & (block == b)).select("item_id", "text").distinct()
        yield sorted(map(tuple, rows.collect()), key=lambda r: (r[0] is None, r[0], r[1]))


def find_contamination(docs: DataFrame, items: DataFrame, edits_per_character: float = EDITS_PER_CHARACTER) -> DataFrame:
    """Each pair of a text (doc_id, text) and an item (item_id, text) that it holds.

    Case and white space don't count; start (for an edited match, the likely one) and end are
    places in the text with both evened out. Null texts and items match nothing, nor do items
    without a character. Repeated rows give repeated pairs. Other columns are ignored.
    """
    found = None
    for block in _item_blocks(items):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block, edits_per_character)
            for ids, texts in text_slices(batches):
                rows = [(i, *m) for i, t in zip(ids.to_pylist(), texts.to_pylist()) for m in index.find(normalized(t))]
                columns = list(zip(*rows)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "item_id", "distance", "start", "end"]
                )

        part = docs.select("doc_id", "text").mapInArrow(search, MATCH_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, edits_per_character: float = EDITS_PER_CHARACTER) -> DataFrame:
    """The rows of docs, with all their columns, whose text holds none of the items."""
    for block in _item_blocks(items):
        docs = docs.mapInArrow(_clean_rows(block, edits_per_character), docs.schema)
    return docs


def _clean_rows(block: list[tuple[int, str]], edits_per_character: float) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(block, edits_per_character)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([not index.find(normalized(t.as_py())) for t in texts], pa.bool_()))

    return clean
