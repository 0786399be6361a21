"""Licence notices in texts, by exact set containment.

A notice's words form a set. A line of text is found when it holds at least the given share of
a notice's set, and so is any run of as many words as the notice has, across line ends, since
notices are often wrapped. Only few places need the full count: words are put in order of their
frequency in the whole corpus, rarest first, and a line or run that holds enough of a set must
hold one of the set's first words (prefix filter). A line must also have enough words (length
filter), and enough of the set still to come where the first shared word stands (positional
filter). The filters rule out nothing that meets the threshold.

Short notices of different licences may differ in a single word. The words that name a licence
must therefore all be there, whatever the share of the others.

The notices are a fixed short list, so they travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tokens import text_slices
from geotrend.llm.words import ALPHANUMERIC, LOWER_ASCII, Words, split_words, text_buffer

CONTAINMENT = 0.8

#: Phrases that name a licence wherever their words follow each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licence notices, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the apache license": "apache",
    "released under the bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "subject to the terms of the eclipse public license": "epl",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
}

#: Words that tell one licence from another.
NAMES = ("apache", "bsd", "commons", "eclipse", "gnu", "lesser", "mit", "mozilla", "nc", "unencumbered")

FOUND_SCHEMA = (
    "doc_id bigint, n_words bigint, phrases array<struct<label: string, start: bigint>>, "
    "notices array<struct<label: string, containment: double>>"
)


def _words_of(phrase: str) -> np.ndarray:
    raw = np.frombuffer(phrase.encode(), np.uint8)
    return split_words(raw, np.array([0, len(raw)]), ALPHANUMERIC).hashes


def _split(texts: pa.Array) -> tuple[np.ndarray, Words]:
    raw, offsets = text_buffer(texts)
    return raw, split_words(raw, offsets, ALPHANUMERIC, LOWER_ASCII)


@dataclass
class _Template:
    label: str
    #: Places of its words in the frequency order, ascending.
    ranks: np.ndarray
    #: Words that a line must share.
    needed: int
    #: Words of the notice, repeated ones included.
    length: int
    #: Places of the words that name the licence.
    names: np.ndarray


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = CONTAINMENT,
    names: tuple[str, ...] = NAMES,
) -> DataFrame:
    """One row per row of docs (doc_id, text): its words, places of phrases and labels of notices.

    Words are runs of ASCII letters, digits and anything beyond ASCII, without regard to ASCII
    case. phrases lists every place, in order of start; notices has each label once, with the
    best containment of any line or run of words that holds all names of the notice. A null text is empty. Other columns are ignored.
    """
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(_words_of, notices)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for _, texts in text_slices(batches):
            place, known = _places(_split(texts)[1].hashes, wanted)
            total += np.bincount(place[known], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["word", "n"])

    counts = np.zeros(len(wanted), np.int64)
    for word, n in docs.select("doc_id", "text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    rank = np.empty(len(wanted), np.int64)
    rank[np.lexsort((wanted, counts))] = np.arange(len(wanted))
    templates = []
    for text, label in notices.items():
        ranks = np.sort(rank[np.searchsorted(wanted, np.unique(_words_of(text)))])
        named = np.array([rank[np.searchsorted(wanted, _words_of(word)[0])] for word in text.split() if word in names], np.int64)
        templates.append(_Template(label, ranks, int(np.ceil(containment * len(ranks) - 1e-9)), len(_words_of(text)), named))
    sequences = [(label, _words_of(phrase)) for phrase, label in phrases.items()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            raw, words = _split(texts)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words.counts), _phrases(words, sequences), _notices(raw, words, wanted, rank, templates)],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return docs.select("doc_id", "text").mapInArrow(find, FOUND_SCHEMA)


def _places(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in the sorted wanted ones, and which of them are there."""
    if not len(wanted):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    return place, wanted[place] == hashes


def _phrases(words: Words, sequences: list[tuple[str, np.ndarray]]) -> pa.Array:
    starts, labels = [np.zeros(0, np.int64)], []
    for label, sequence in sequences:
        n = max(0, len(words.hashes) - len(sequence) + 1)
        at = np.flatnonzero(words.hashes[:n] == sequence[0])
        for k, word in enumerate(sequence[1:], 1):
            at = at[words.hashes[at + k] == word]
        text = np.searchsorted(words.first, at, side="right")
        at = at[at + len(sequence) <= words.first[text]]
        starts.append(at)
        labels += [label] * len(at)
    places = np.concatenate(starts)
    order = np.argsort(places, kind="stable")
    places, offsets = places[order], np.searchsorted(places[order], words.first)
    base = np.repeat(words.first[:-1], np.diff(offsets))
    found = pa.StructArray.from_arrays([pa.array(labels, pa.string()).take(pa.array(order)), pa.array(places - base)], ["label", "start"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), found)


def _notices(raw: np.ndarray, words: Words, wanted: np.ndarray, rank: np.ndarray, templates: list[_Template]) -> pa.Array:
    best: list[dict[str, float]] = [{} for _ in words.counts]
    place, known = _places(words.hashes, wanted)
    at = np.flatnonzero(known)
    # Lines are numbered over all texts; a text's first line is a new one too.
    line_ends = np.flatnonzero(raw == 10)
    text = np.searchsorted(words.first, at, side="right") - 1
    line = np.searchsorted(line_ends, words.start[at]) + text
    pairs = np.unique(line * len(wanted) + rank[place[at]]) if len(at) else np.zeros(0, np.int64)
    lines, ranks = np.divmod(pairs, max(1, len(wanted)))
    begins = np.flatnonzero(np.diff(lines, prepend=-1))
    sizes = np.diff(np.append(begins, len(lines)))  # known words in each line: the only ones that can be shared
    text_of_line = dict(zip(line.tolist(), text.tolist())) if len(at) else {}
    for template in templates:
        size = len(template.ranks)
        prefix = template.ranks[: size - template.needed + 1]
        long_enough = np.repeat(sizes >= template.needed, sizes)
        hit = np.flatnonzero(np.isin(ranks, prefix) & long_enough)
        for k in np.unique(np.searchsorted(begins, hit, side="right") - 1).tolist():
            held = ranks[begins[k] : begins[k] + sizes[k]]
            first = held[np.isin(held, prefix)][0]
            to_come = min(int((held >= first).sum()), int((template.ranks >= first).sum()))
            if to_come < template.needed:
                continue
            shared = int(np.isin(template.ranks, held).sum())
            if shared >= template.needed and np.isin(template.names, held).all():
                found = best[text_of_line[int(lines[begins[k]])]]
                found[template.label] = max(found.get(template.label, 0.0), shared / size)
        for k, shared in zip(*_in_runs(at, rank[place[at]], words.first[text], template)):
            found = best[text[k]]
            found[template.label] = max(found.get(template.label, 0.0), float(shared / size))
    kind = pa.list_(pa.struct([("label", pa.string()), ("containment", pa.float64())]))
    return pa.array([[{"label": k, "containment": v} for k, v in sorted(x.items())] for x in best], kind)


def _in_runs(at: np.ndarray, ranks: np.ndarray, first: np.ndarray, template: _Template) -> tuple[np.ndarray, np.ndarray]:
    """Runs of template.length words that hold enough of the notice: one of their words, and how many they share.

    at has the places of known words, ranks their order, first the first word of their text.
    """
    rare = at[np.isin(ranks, template.ranks[: len(template.ranks) - template.needed + 1])]
    near = np.searchsorted(rare, at - template.length, side="right") < np.searchsorted(rare, at + template.length)
    mine = np.flatnonzero(near & np.isin(ranks, template.ranks))
    at, ranks, first = at[mine], ranks[mine], first[mine]
    order = np.lexsort((at, ranks))
    again = np.flatnonzero(ranks[order][1:] == ranks[order][:-1])
    last = np.full(len(at), -1)
    last[order[again + 1]] = at[order[again]]
    # A word counts for the runs that begin after its last occurrence and reach it.
    begin = np.maximum(np.maximum(last + 1, at - template.length + 1), first)
    shared = np.searchsorted(np.sort(begin), begin, side="right") - np.searchsorted(at, begin)
    enough = shared >= template.needed
    for name in template.names:
        named = np.append(-1, at[ranks == name])
        enough &= named[np.searchsorted(named, at, side="right") - 1] >= np.maximum(at - template.length + 1, first)
    return mine[enough], shared[enough]
