"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and gives every position a probability for
each language; a text's probabilities are their mean over all its positions. It is small and
trained here, in numpy, by backpropagation through time on a bounded sample of labelled texts.

Prediction covers whole texts: they are cut into equal stretches, and many stretches advance
together, so that each step is a few operations on matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.llm.tokens import text_slices
from geotrend.llm.words import text_buffer

UNKNOWN = "und"
UNITS = 8
STRETCH = 128
TOGETHER = 1024

#: Bound of the training sample: so many texts per language, and so many characters of each. Those
#: of a longer text come from so many places that are spread over all of it.
TEXTS_PER_LANGUAGE = 300
TRAINING_CHARS = 1500
TRAINING_PLACES = 6
TRAINING_STRETCH = 48
TRAINING_STEPS = 250
TRAINING_BATCH = 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteTagger:
    """The network: one gated recurrent layer per direction and a softmax per position."""

    def __init__(self, labels: list[str], seed: int = 1):
        rng, n = np.random.default_rng(seed), len(labels)
        normal = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.labels = labels
        self.weights = {"bias": np.zeros(n, np.float32)}
        for way in "fb":
            self.weights |= {
                f"in_{way}": normal(256, 3 * UNITS, by=0.3),
                f"re_{way}": normal(UNITS, 3 * UNITS, by=UNITS**-0.5),
                f"out_{way}": normal(UNITS, n, by=UNITS**-0.5),
            }

    def _read(self, way: str, text: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States at each position; text and mask are by position, then stretch. keep: also what learning needs."""
        inputs, recurrent = self.weights[f"in_{way}"], self.weights[f"re_{way}"]
        state = np.zeros((text.shape[1], UNITS), np.float32)
        states, kept = np.empty((*text.shape, UNITS), np.float32), []
        for t in range(len(text)) if way == "f" else range(len(text) - 1, -1, -1):
            given, own = inputs[text[t]], state @ recurrent
            gates = _sigmoid(given[:, : 2 * UNITS] + own[:, : 2 * UNITS])
            hold, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(given[:, 2 * UNITS :] + reset * own[:, 2 * UNITS :])
            if keep:
                kept.append((t, state, hold, reset, new, own[:, 2 * UNITS :]))
            state = (new + hold * (state - new)) * mask[t][:, None]
            states[t] = state
        return states, kept

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        w = self.weights
        scores = forward @ w["out_f"] + backward @ w["out_b"] + w["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def tag(self, text: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Probability of each label at each position."""
        return self._probabilities(self._read("f", text, mask)[0], self._read("b", text, mask)[0])

    def gradients(self, text: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per position and its derivatives; label is by stretch."""
        w, total = self.weights, mask.sum()
        read = {way: self._read(way, text, mask, keep=True) for way in "fb"}
        chance = self._probabilities(read["f"][0], read["b"][0])
        stretch = np.arange(text.shape[1])
        loss = -(np.log(chance[:, stretch, label] + 1e-9) * mask).sum() / total
        error = chance
        error[:, stretch, label] -= 1
        error *= (mask / total)[..., None]
        out = {"bias": error.sum((0, 1))}
        for way, (states, kept) in read.items():
            recurrent = w[f"re_{way}"]
            out[f"out_{way}"] = np.tensordot(states, error, ((0, 1), (0, 1)))
            d_states = error @ w[f"out_{way}"].T
            d_in, d_re = np.zeros_like(w[f"in_{way}"]), np.zeros_like(recurrent)
            back = np.zeros((text.shape[1], UNITS), np.float32)
            for t, before, hold, reset, new, own in reversed(kept):
                d = (back + d_states[t]) * mask[t][:, None]
                d_new = d * (1 - hold) * (1 - new * new)
                d_hold = d * (before - new) * hold * (1 - hold)
                d_reset = d_new * own * reset * (1 - reset)
                d_own = np.concatenate([d_hold, d_reset, d_new * reset], 1)
                np.add.at(d_in, text[t], np.concatenate([d_hold, d_reset, d_new], 1))
                d_re += before.T @ d_own
                back = d * hold + d_own @ recurrent.T
            out[f"in_{way}"], out[f"re_{way}"] = d_in, d_re
        return float(loss), out

    def fit(self, texts: list[str], labels: list[str], steps: int = TRAINING_STEPS, seed: int = 1) -> None:
        """Learns from stretches of the texts, drawn evenly over the labels, with the Adam rule."""
        rng, size = np.random.default_rng(seed), TRAINING_STRETCH
        raw = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        of_label = [[i for i, label in enumerate(labels) if label == name and len(raw[i])] for name in self.labels]
        usable = [k for k, found in enumerate(of_label) if found]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1 if usable else 1):
            label = np.array(usable)[rng.integers(len(usable), size=TRAINING_BATCH)]
            text, mask = np.zeros((size, TRAINING_BATCH), np.uint8), np.zeros((size, TRAINING_BATCH), np.float32)
            for k, name in enumerate(label):
                own = raw[of_label[name][rng.integers(len(of_label[name]))]]
                a = rng.integers(max(1, len(own) - size + 1))
                part = own[a : a + size]
                text[: len(part), k], mask[: len(part), k] = part, 1
            _, slopes = self.gradients(text, mask, label)
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope * slope
                step_size = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - step_size).astype(np.float32)

    def pooled(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each label over all positions of each text; zeros for an empty text."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH + offsets[owner]
        length = np.minimum(offsets[owner + 1] - start, STRETCH)
        padded = np.append(raw, np.zeros(STRETCH, np.uint8))
        sums = np.zeros((len(sizes), len(self.labels)))
        for a in range(0, len(owner), TOGETHER):
            part = slice(a, a + TOGETHER)
            mask = (np.arange(STRETCH)[:, None] < length[part]).astype(np.float32)
            chance = self.tag(padded[np.arange(STRETCH)[:, None] + start[part]], mask)
            np.add.at(sums, owner[part], np.einsum("tnk,tn->nk", chance, mask))
        return sums / np.maximum(sizes, 1)[:, None]


def _spread_sample(text: Column) -> Column:
    size = TRAINING_CHARS // TRAINING_PLACES
    begin = lambda i: (F.floor(i * (F.length(text) - size) / (TRAINING_PLACES - 1)) + 1).cast("int")
    places = F.transform(F.sequence(F.lit(0), F.lit(TRAINING_PLACES - 1)), lambda i: F.substring(text, begin(i), F.lit(size)))
    return F.when(F.length(text) <= TRAINING_CHARS, text).otherwise(F.array_join(places, "\n"))


def train_language_model(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteTagger:
    """A network for the values of column lang, learned from a bounded sample of labelled (doc_id, text, lang).

    The sample is the same for the same rows, whatever their order. Rows without text or lang don't count.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "text"))
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = (
        rows.select("lang", F.row_number().over(order).alias("_place"), _spread_sample(F.col("text")).alias("text"))
        .where(F.col("_place") <= texts_per_language)
        .orderBy("lang", "_place")
        .collect()
    )
    model = ByteTagger(sorted({r.lang for r in sample}))
    model.fit([r.text for r in sample], [r.lang for r in sample])
    return model


def identify_language(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, lang_pred and score, the text's probability for it.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language. Other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            chance = model.pooled(*text_buffer(texts))
            top = chance.argmax(1)
            names = pa.array(model.labels, pa.string()).take(pa.array(top))
            yield pa.RecordBatch.from_arrays([ids, names, pa.array(chance[np.arange(len(top)), top])], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.labels else F.lit(False)
    none = docs.where(~letters).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.labels:
        return none
    return docs.where(letters).select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double").unionByName(none)
