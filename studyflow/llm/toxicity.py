"""Toxicity of texts, by a bidirectional recurrent network over overlapping windows.

Each word enters as a few numbers: how much more often the word itself, and the four-byte pieces it is made
of, occur in toxic training texts than in others.  Pieces carry over to forms of a word that training never
saw.  A gated recurrent network reads each window in both directions, attention weighs its states, and a
text is as toxic as its most toxic window.  A label says nothing about where in a text the toxic words are, so
training looks for the window itself: it always learns from the one that scores highest so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.word_hashes import Words, mixed, slices, words_of

WINDOW, STEP = 32, 24  # words
HIDDEN = 8
INPUTS = 5
PIECE_BYTES = 4
_TABLE_BITS = 20
#: Most labelled texts of either kind that the network learns from.
TRAINING_TEXTS = 1000
ROUNDS, BATCH, LEARNING_RATE = 10, 64, 0.02
#: A clean text taken for toxic costs as much as this many toxic ones missed.
FALSE_ALARM = 3


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the pieces of all words, spaces at their ends included, and where each word's begin."""
    data = words.data | (((words.data >= 65) & (words.data <= 90)) << 5).astype(np.uint8)
    codes = np.zeros(max(len(data) - PIECE_BYTES + 1, 0), np.uint64)
    for i in range(PIECE_BYTES):
        codes = codes << np.uint64(8) | data[i : i + len(codes)]
    counts = np.maximum(words.ends - words.starts + 3 - PIECE_BYTES, 1)
    firsts = np.cumsum(counts) - counts
    places = np.repeat(words.starts - 1 - firsts, counts) + np.arange(counts.sum())
    return _slots(mixed(codes[np.minimum(places, len(codes) - 1)])) if len(codes) else places, firsts


@dataclass
class Evidence:
    """In how many toxic and other training texts each word and each piece occurs."""

    texts: np.ndarray = field(default_factory=lambda: np.zeros(2))
    words: np.ndarray = field(default_factory=lambda: np.zeros((2, 1 << _TABLE_BITS), np.float32))
    pieces: np.ndarray = field(default_factory=lambda: np.zeros((2, 1 << _TABLE_BITS), np.float32))

    def learn(self, text: bytes, label: int) -> None:
        words = words_of([text])
        self.texts[label] += 1
        self.words[label][np.unique(_slots(words.hashes))] += 1
        if len(words.starts):
            self.pieces[label][np.unique(_pieces(words)[0])] += 1

    def _odds(self, table: np.ndarray, slots: np.ndarray, own: int | None) -> np.ndarray:
        seen = [table[label][slots] - (label == own) for label in (0, 1)]
        texts = [self.texts[label] - (label == own) for label in (0, 1)]
        # A single sighting says little; the rarer kind of text may not look telling by itself.
        prior = [2 * t / max(sum(texts), 1) + 0.01 for t in texts]
        return np.log((seen[1] + prior[1]) / prior[1]) - np.log((seen[0] + prior[0]) / prior[0])

    @cached_property
    def _final(self) -> list[np.ndarray]:
        """Odds of all slots, once there is nothing more to learn."""
        return [self._odds(table, np.arange(1 << _TABLE_BITS), None).astype(np.float32) for table in (self.words, self.pieces)]

    def inputs(self, words: Words, own: int | None = None) -> np.ndarray:
        """Network inputs of each word.  For a training text, ``own`` is its label, whose sighting is left out."""
        slots, firsts = _pieces(words)
        if not len(firsts):
            return np.zeros((0, INPUTS), np.float32)
        if own is None:
            odds, own_odds = self._final[1][slots], self._final[0][_slots(words.hashes)]
        else:
            odds, own_odds = self._odds(self.pieces, slots, own), self._odds(self.words, _slots(words.hashes), own)
        counts = np.diff(np.r_[firsts, len(slots)])
        columns = [
            own_odds,
            np.maximum.reduceat(odds, firsts),
            np.minimum.reduceat(odds, firsts),
            np.add.reduceat(odds, firsts) / counts,
            np.log2(counts) - 2,
        ]
        return np.stack(columns, axis=1).astype(np.float32) / 2


def window_places(text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of all overlapping windows (-1 beyond a text's end), and the text each belongs to."""
    starts = np.r_[0, text_ends[:-1]].astype(np.int64)
    counts = np.maximum(-(-(text_ends - starts - WINDOW) // STEP) + 1, 1)
    owner = np.repeat(np.arange(len(text_ends)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (starts[owner] + STEP * step)[:, None] + np.arange(WINDOW)
    return np.where(places < text_ends[owner][:, None], places, -1), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one for each direction, attention over their states, and an output unit."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"attend": start(2 * HIDDEN), "out": start(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in ("left", "right"):
            self.weights |= {
                f"{side}_in": start(INPUTS, 3 * HIDDEN),
                f"{side}_gates": start(HIDDEN, 2 * HIDDEN),
                f"{side}_new": start(HIDDEN, HIDDEN),
                f"{side}_bias": np.zeros(3 * HIDDEN, np.float32),
            }

    def _read(self, side: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """States after each word; padding leaves the state as it is."""
        w, states = self.weights, np.zeros((*mask.shape, HIDDEN), np.float32)
        entered = x @ w[f"{side}_in"] + w[f"{side}_bias"]
        state = np.zeros((mask.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if side == "left" else reversed(range(len(x))):
            gates = _sigmoid(entered[t][:, : 2 * HIDDEN] + state @ w[f"{side}_gates"])
            update, reset = gates[:, :HIDDEN] * mask[t][:, None], gates[:, HIDDEN:]
            new = np.tanh(entered[t][:, 2 * HIDDEN :] + (reset * state) @ w[f"{side}_new"])
            if trace is not None:
                trace.append((t, state, update, reset, new))
            state = state + update * (new - state)
            states[t] = state
        return states

    def forward(self, x: np.ndarray, mask: np.ndarray, traces: dict | None = None) -> np.ndarray:
        """Score before the sigmoid of each window; ``x`` is words by windows by inputs."""
        sides = [
            self._read(side, x, mask, None if traces is None else traces.setdefault(side, [])) for side in ("left", "right")
        ]
        states = np.concatenate(sides, axis=2)
        pull = states @ self.weights["attend"] + np.where(mask, 0, -1e9).astype(np.float32)
        share = np.exp(pull - pull.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        if traces is not None:
            traces |= {"states": states, "share": share, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss, by going back through both directions."""
        traces: dict = {}
        error = (_sigmoid(self.forward(x, mask, traces)) - labels) * importance / len(labels)
        w, states, share, pooled = self.weights, traces["states"], traces["share"], traces["pooled"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        into_pool = error[:, None] * w["out"]
        into_pull = share * ((states - pooled) * into_pool).sum(2)
        grads["attend"] = np.einsum("tnh,tn->h", states, into_pull)
        into_states = share[:, :, None] * into_pool + into_pull[:, :, None] * w["attend"]
        for side, part in (("left", into_states[:, :, :HIDDEN]), ("right", into_states[:, :, HIDDEN:])):
            into_entered = np.zeros((*mask.shape, 3 * HIDDEN), np.float32)
            for name in ("gates", "new"):
                grads[f"{side}_{name}"] = np.zeros_like(w[f"{side}_{name}"])
            later = np.zeros_like(part[0])
            for t, state, update, reset, new in reversed(traces[side]):
                later = later + part[t]
                into_new = later * update * (1 - new**2)
                into_mixed = into_new @ w[f"{side}_new"].T
                # Padding has no update, and its gate no gradient.
                gate = later * (new - state) * update * np.where(mask[t][:, None], 1 - update, 0)
                into_gates = np.hstack([gate, into_mixed * state * reset * (1 - reset)])
                grads[f"{side}_new"] += (reset * state).T @ into_new
                grads[f"{side}_gates"] += state.T @ into_gates
                into_entered[t] = np.hstack([into_gates, into_new])
                later = later * (1 - update) + into_mixed * reset + into_gates @ w[f"{side}_gates"].T
            grads[f"{side}_in"] = np.einsum("tni,tnh->ih", x, into_entered)
            grads[f"{side}_bias"] = into_entered.sum((0, 1))
        return grads


@dataclass
class Classifier:
    """What the workers need to score texts."""

    evidence: Evidence
    network: Network

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability for each text that it is toxic."""
        words = words_of(texts)
        places, owner = window_places(words.text_ends)
        tops = np.full(len(texts), -np.inf)
        np.maximum.at(tops, owner, _window_scores(self.network, self.evidence.inputs(words), places))
        return _sigmoid(tops)


def _gathered(inputs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.vstack([inputs, np.zeros((1, INPUTS), np.float32)])
    return padded[places.T], places.T >= 0


def _window_scores(network: Network, inputs: np.ndarray, places: np.ndarray, at_once: int = 4096) -> np.ndarray:
    parts = [network.forward(*_gathered(inputs, places[i : i + at_once])) for i in range(0, len(places), at_once)]
    return np.concatenate(parts) if parts else np.empty(0)


def train(texts: list[bytes], labels: list[int]) -> Classifier:
    """Fit the network to labelled texts; with one kind of label only, everything scores close to that kind."""
    evidence, network = Evidence(), Network()
    for text, label in zip(texts, labels, strict=True):
        evidence.learn(text, label)
    if not texts:
        network.weights["out"][:] = 0
        network.weights["bias"][:] = -10  # nothing is known to be toxic
        return Classifier(evidence, network)
    inputs, ends = [], []
    for text, label in zip(texts, labels, strict=True):
        words = words_of([text])
        inputs.append(evidence.inputs(words, own=label))
        ends.append(len(words.starts))
    everything = np.concatenate(inputs)
    places, owner = window_places(np.cumsum(ends))
    truth = np.array(labels, np.float32)
    # Both kinds of text weigh the same.
    weight = (0.5 * len(truth) / np.maximum(np.bincount(labels, minlength=2), 1)).astype(np.float32)
    random = np.random.default_rng(11)
    # At first, the most telling single word shows where to look.
    first = np.where(places >= 0, np.r_[everything[:, :2].sum(1), 0][places], -9).max(1)
    mean = {name: np.zeros_like(value) for name, value in network.weights.items()}
    square, steps = {name: np.zeros_like(value) for name, value in network.weights.items()}, 0
    for turn in range(ROUNDS):
        standing = first if turn == 0 else _window_scores(network, everything, places)
        order = np.lexsort((-standing, owner))
        chosen = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        for batch in np.array_split(random.permutation(chosen), -(-len(chosen) // BATCH)):
            label = truth[owner[batch]]
            grads = network.gradients(*_gathered(everything, places[batch]), label, weight[label.astype(int)])
            steps += 1
            for name, grad in grads.items():
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad**2
                change = mean[name] / (1 - 0.9**steps) / (np.sqrt(square[name] / (1 - 0.99**steps)) + 1e-6)
                network.weights[name] -= (LEARNING_RATE * (1 - turn / ROUNDS) * change).astype(np.float32)
    tops = np.full(len(texts), -np.inf)
    np.maximum.at(tops, owner, _window_scores(network, everything, places))
    network.weights["bias"] -= np.float32(_border(tops, truth))
    return Classifier(evidence, network)


def _border(scores: np.ndarray, truth: np.ndarray) -> float:
    """Where to part toxic from other texts: in the middle of the best gap between two scores."""
    order = np.argsort(-scores)
    toxic = truth[order] == 1
    cost = np.r_[0, np.cumsum(np.where(toxic, -1, FALSE_ALARM))]
    best = int(np.argmin(cost))
    edges = np.r_[scores[order[0]] + 2, scores[order], scores[order[-1]] - 2]
    return float(edges[best] + edges[best + 1]) / 2


def fitted(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Classifier:
    """Train on a sample of labelled documents: ``most`` of either kind at most, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``.  Rows whose label is neither 0 nor 1 are left out, and so are null
    texts.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("doc_id is not null")
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    few = F.broadcast(chosen[0].union(chosen[1]))  # 2 * most rows of two numbers
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).join(few, "doc_id")
    sample = rows.where(F.col("text").isNotNull()).select("doc_id", "text", "toxic").collect()
    sample.sort()
    return train([bytes(row.text) for row in sample], [row.toxic for row in sample])


def with_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All columns of the documents and ``toxicity``, from 0 to 1.

    Every window of the whole text is scored.  A null text counts as empty, and texts without words all have
    the same, low score.  A column of that name in the input is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [shared.value.scores(some) for some in slices(t.as_py() for t in column)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    score = F.arrow_udf(run, "double")
    return docs.withColumn("toxicity", score(F.col("text").cast("binary")))
