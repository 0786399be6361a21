"""Phrases that occur far more often than their parts would suggest.

Counting follows the layout of external stream estimation. Each word sends the words from
itself to the end of its piece, at most ``longest`` of them, as one key. The keys of all texts
are dealt into ranges and put in *prefix order*, where one scan counts every phrase, since the
occurrences of a phrase are the adjacent keys that begin with it. A phrase at the edge of a
range is counted in parts, which a last sum brings together, so that no word, however common,
binds its keys to one task.

The frequent phrases then form two streams, in prefix order and in suffix order. Merge joins
advance them in lockstep to find how often the left part, the right part and the extensions of
each phrase occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tokens import text_slices
from geotrend.llm.words import IDENTITY, LOWER_ASCII, mix, split_words, text_buffer
from geotrend.session import scratch_path

LONGEST = 4
MIN_COUNT = 30
#: A phrase is dropped when a longer one accounts for this share of its occurrences, in percent.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
SLICE_BYTES = 2 << 20
#: Text whose keys make up one range, which a task counts in memory.
RANGE_BYTES = 4 << 20
#: The ranges are cut by every so many keys of so many texts a range.
SAMPLE_STEP, SAMPLED_TEXTS = 16, 4

_BREAKS = np.isin(IDENTITY, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_WORD_BYTES = ~_BREAKS & ~np.isin(IDENTITY, np.frombuffer(b" \t", np.uint8))
#: In keys, byte 0 separates words, so that a phrase comes right before those that it begins.
#: Bytes 0 to 8 move up by one; byte 9, the tab, is never part of a word.
_KEY_BYTES = np.where(LOWER_ASCII <= 8, LOWER_ASCII + 1, LOWER_ASCII).astype(np.uint8)
_TEXT_BYTES = bytes([0x20, *range(9), *range(10, 256)])
_HIGH = np.uint64(0xFFFFFFFF00000000)
_STEP = np.uint64(0xD1342543DE82EF95)

COUNT_SCHEMA = "lang string, phrase string, n bigint"


def _places(hashes: np.ndarray) -> np.ndarray:
    """Where keys stand in prefix order, as two numbers each, from the hashes of their first four words (0: none)."""
    four = np.zeros((4, hashes.shape[1]), np.uint64)
    four[: len(hashes)] = hashes[:4]
    return (four[::2] & _HIGH) | (four[1::2] >> np.uint64(32))


def _ranges_of(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the sorted bounds are not beyond each place."""
    left, right = (np.searchsorted(bounds[0], places[0], side) for side in ("left", "right"))
    out = left.copy()
    for a in np.unique(left[left < right]).tolist():
        at = np.flatnonzero((left == a) & (right > a))
        out[at] += np.searchsorted(bounds[1, a : right[at[0]]], places[1, at], side="right")
    return out


def _phrase_keys(langs: pa.Array, texts: pa.Array, longest: int, bounds: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """The longest phrase at each word as keys, packed by range and language, and the places of the keys.

    A packed row holds the words of its keys, each with a separator behind it, and as arrays of
    bytes and 32-bit integers how many words each key has and how often it occurs in these texts.
    """
    raw, offsets = text_buffer(texts)
    words = split_words(raw, offsets, _WORD_BYTES, _KEY_BYTES)
    total = len(words.start)
    langs = langs.dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(zero_copy_only=False), words.counts).astype(np.uint64)
    piece = np.searchsorted(np.flatnonzero(_BREAKS[raw]), words.start)
    opens = np.ones(total + 1, bool)
    opens[1:total] = piece[1:] != piece[:-1]
    opens[words.first] = True
    borders = np.flatnonzero(opens)
    at = np.arange(total)
    length = np.minimum(borders[np.searchsorted(borders, at, side="right")] - at, longest)
    hashes = mix(words.hashes + (lang + np.uint64(1)) * _STEP)
    for k in range(1, longest):
        more = np.flatnonzero(length > k)
        hashes[more] = mix(hashes[more] * _STEP + words.hashes[more + k])
    _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    following = np.zeros((longest, len(first)), np.uint64)
    for k in range(longest):
        have = np.flatnonzero(length[first] > k)
        following[k, have] = words.hashes[first[have] + k]
    places = _places(following)
    # Keys that begin alike go side by side, where the shuffle's compression sees it.
    group = _ranges_of(places, bounds) * len(langs.dictionary) + lang[first].astype(np.int64)
    order = np.lexsort((places[0], group))
    first, counts, places, group = first[order], counts[order], places[:, order], group[order]

    size = length[first]
    ends = np.cumsum(size)
    each = np.repeat(first - ends + size, size) + np.arange(int(size.sum()))
    bytes_of = (words.end[each] - words.start[each] + 1).astype(np.int64)
    stops = np.cumsum(bytes_of)
    place = np.repeat(words.start[each] - stops + bytes_of, bytes_of)
    place += np.arange(len(place))
    keys = np.append(_KEY_BYTES[raw], np.uint8(0))[place]
    keys[stops - 1] = 0
    opens = np.flatnonzero(np.diff(group, prepend=-1))
    cuts = np.append(opens, len(group))
    part, lang_of = np.divmod(group[opens], max(1, len(langs.dictionary)))
    word_cuts = np.append(0, stops)[np.append(0, ends)[cuts]]
    packed = [(word_cuts, keys), (cuts, size.astype(np.uint8)), (cuts * 4, counts.astype(np.uint32))]
    columns = [
        pa.Array.from_buffers(pa.binary(), len(opens), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(values)])
        for at, values in packed
    ]
    names = ["part", "lang", "words", "sizes", "counts"]
    lang_names = langs.dictionary.take(pa.array(lang_of)).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), lang_names, *columns], names), places


def _count_prefixes(table: pa.Table, longest: int, min_count: int) -> pa.RecordBatch:
    """(lang, phrase, n) of one range of packed keys.

    The keys are put in prefix order: by the hashes of their first words, then of their second
    ones and so on, so that equal beginnings stand together. Phrases that the first or the last key of
    the range begins with may go on in the ranges beside it and are always given.
    """
    raw, sizes, counts = (text_buffer(table[name]) for name in ("words", "sizes", "counts"))
    codes = table["lang"].combine_chunks().dictionary_encode()
    code = np.repeat(codes.indices.to_numpy(zero_copy_only=False), np.diff(sizes[1]))
    names, raw, size, counts = codes.dictionary.to_pylist(), raw[0], sizes[0].astype(np.int64), counts[0].view(np.uint32).astype(np.int64)
    words = split_words(raw, np.array([0, len(raw)]), IDENTITY != 0)
    first = np.cumsum(size) - size
    hashes = np.zeros((longest, len(size)), np.uint64)
    for k in range(longest):
        have = np.flatnonzero(size > k)
        hashes[k, have] = words.hashes[first[have] + k]
    places = _places(hashes)
    order = np.lexsort(places[::-1])
    edges = hashes[:, order[[0, -1]]] & _HIGH
    order = np.lexsort(hashes[::-1])
    size, hashes, counts = size[order], hashes[:, order], counts[order]
    code, first = code[order], first[order]

    langs, phrases, found = [], [], []
    alike, at_edge = np.ones(len(order), bool), np.ones((2, len(order)), bool)
    alike[0] = False
    for k in range(longest):
        alike[1:] &= hashes[k, 1:] == hashes[k, :-1]
        at_edge &= (hashes[k] & _HIGH) == edges[k][:, None]
        have = np.flatnonzero(size > k)
        if not len(have):
            break
        starts = np.flatnonzero(~alike[have])
        stops = np.append(starts[1:], len(have))
        partial = at_edge[:, have[starts]].any(axis=0)
        for i in np.flatnonzero((np.add.reduceat(counts[have], starts) >= min_count) | partial).tolist():
            rows = have[starts[i] : stops[i]]
            word = first[rows[0]]
            phrase = raw[words.start[word] : words.end[word + k]].tobytes().translate(_TEXT_BYTES).decode("utf-8", "replace")
            by_lang = np.bincount(code[rows], counts[rows]).astype(np.int64)
            for c in np.flatnonzero(by_lang >= (1 if partial[i] else min_count)).tolist():
                langs.append(names[c])
                phrases.append(phrase)
                found.append(int(by_lang[c]))
    for c, n in enumerate(np.bincount(code, counts).astype(np.int64).tolist()):
        langs.append(names[c])
        phrases.append(None)
        found.append(n)
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(found)], ["lang", "phrase", "n"])


def count_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) for every phrase of up to ``longest`` words that occurs ``min_count`` times in a language.

    A row without a phrase holds the number of all words of its language. Texts are
    lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends, and these into words
    at blanks and tabs; a phrase lies within one piece, and its occurrences may overlap. A null
    text is empty, a null language counts as ``und``. Repeated rows count as often as they
    occur. Other columns are ignored.
    """

    def slices(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for langs, part in text_slices(batches, SLICE_BYTES):
            yield _phrase_keys(langs, part, longest, bounds)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, places in slices(batches, np.zeros((2, 0), np.uint64)):
            yield pa.RecordBatch.from_arrays([pa.array(x[::SAMPLE_STEP].view(np.int64)) for x in places], ["a", "b"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in slices(batches, bounds):
            yield batch

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            yield _count_prefixes(pa.Table.from_batches(held), longest, min_count)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    rows, total = texts.agg(F.count("lang"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    count = int(total // RANGE_BYTES) + 1
    # A few texts per range tell where to cut; this decides how even the ranges are, not what is counted.
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(rows // (SAMPLED_TEXTS * count) + 1)) == 0)
    seen = np.array([(r.a, r.b) for r in some.mapInArrow(sample, "a bigint, b bigint").collect()], np.int64).reshape(-1, 2).T.view(np.uint64)
    seen = seen[:, np.lexsort(seen[::-1])]
    bounds = seen[:, [k * seen.shape[1] // count for k in range(1, count)]] if seen.shape[1] else seen
    packed = texts.mapInArrow(keys, "part int, lang string, words binary, sizes binary, counts binary")
    ranges = packed.repartitionById(count, "part").drop("part")
    parts = ranges.mapInArrow(scan, COUNT_SCHEMA)
    counts = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("phrase").isNull() | (F.col("n") >= min_count))


def mine_collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of two words or more whose parts seldom occur apart: lang, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language.
    The score is ``floor(2000000 * a / (l + r))`` for the cut where that is lowest (of equal
    ones the leftmost). A phrase goes when a longer one that holds it has 80 % of its count. See
    count_phrases for words, nulls and repeated rows; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-counts")
    count_phrases(docs, longest, min_count).write.parquet(path)
    counts = spark.read.parquet(path)
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("n"))
    phrases = counts.where(F.col("phrase").isNotNull()).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))
    joined = lambda start, size: F.array_join(F.slice("_words", start, size), " ")
    size = F.size("_words")

    # Each stream is sorted by the part that it is joined on, and both sides advance together.
    cuts = phrases.where(size > 1).select(
        "lang", "phrase", "a", "_words", F.explode(F.sequence(F.lit(1), size - 1)).alias("_cut")
    )
    cuts = cuts.select("lang", "phrase", "a", "_cut", joined(1, F.col("_cut")).alias("_left"), joined(F.col("_cut") + 1, size - F.col("_cut")).alias("_right"))
    by_prefix = phrases.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    by_suffix = phrases.select("lang", F.col("phrase").alias("_right"), F.col("a").alias("r"))
    wide = lambda column: F.col(column).cast("decimal(20,0)")
    score = F.expr(f"(cast({SCORE_SCALE} as decimal(8,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.join(by_prefix.hint("merge"), ["lang", "_left"]).join(by_suffix.hint("merge"), ["lang", "_right"])
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "_cut", "l", "r")).alias("_worst"))

    # A phrase inside a longer one also lies inside one with a single word more, which occurs no less often.
    extensions = (
        phrases.where(size > 2)
        .select("lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("_longer"))
    )
    covered = F.coalesce(wide("_longer") * 100 >= wide("a") * COVERED_PERCENT, F.lit(False))
    return (
        worst.join(extensions.hint("merge"), ["lang", "phrase"], "left")
        .where(~covered)
        .join(totals, "lang")
        .select("lang", "phrase", "a", "_worst.l", "_worst.r", "n", F.col("_worst.score").cast("bigint").alias("score"))
    )
