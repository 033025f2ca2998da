"""Toxic documents, scored by a bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words. Each word enters as a learnt
vector of its own and the mean of learnt vectors of its character triples, so
that unseen forms of a word still count. It is trained in numpy on a bounded
sample of labelled documents; a document's score is that of its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.common import read_documents
from moodlake.session import ship_package
from moodlake.sources.tables import read_table

WINDOW, STEP = 16, 12
#: The network is fitted on this many toxic and this many other labelled documents at most, none longer than MAX_FIT_CHARS.
FIT_TOXIC, FIT_OTHER, MAX_FIT_CHARS = 700, 900, 10_000
EPOCHS = 12
HELD_OUT_PARTS = 5
_SLOTS, _DIM, _HIDDEN, _ATTENTION = 8192, 8, 12, 8
_PUNCTUATION = b".,;:!?\"'()[]{}<>*_-"

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The distinct words of some texts: slots of each word and of its character triples."""

    def __init__(self, texts: list[str]):
        index: dict[bytes, int] = {}
        self.ids = [np.array([index.setdefault(w, len(index)) for w in (t or "").lower().encode().split()], np.int32)
                    for t in texts]
        words = [b"<" + w.strip(_PUNCTUATION) + b">" for w in index] or [b"<>"]
        sizes = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(words) + b"  ", np.uint8).astype(np.uint64)
        triples = (raw[:-2] * np.uint64(0x9E3779B1) ^ raw[1:-1] * np.uint64(0x85EBCA77) ^ raw[2:] * np.uint64(0xC2B2AE3D))
        self.begin = np.cumsum(sizes) - sizes
        self.triples = ((triples * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(51)).astype(np.int32)
        last = np.cumsum(sizes)
        self.triples[np.concatenate((last - 1, last - 2))] = 0  # those that reach into the next word
        self.sizes = np.maximum(sizes - 2, 1)
        powers = np.uint64(31) ** (np.arange(len(raw) - 2, dtype=np.uint64) - np.repeat(self.begin, sizes).astype(np.uint64))
        self.slots = ((np.add.reduceat(raw[:-2] * powers, self.begin) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int32)

    def vectors(self, p: Params, rows: np.ndarray | None = None) -> np.ndarray:
        characters = np.add.reduceat(p["characters"][self.triples], self.begin, axis=0) / self.sizes[:, None]
        return np.concatenate((p["words"][self.slots], characters), axis=1)


def windows(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every text's overlapping windows as rows of word ids (-1: none), and which text each is from."""
    rows, owner = [], []
    for i, own in enumerate(ids):
        if not len(own):
            continue
        starts = np.minimum(np.arange(0, max(len(own) - WINDOW + STEP, 1), STEP), max(len(own) - WINDOW, 0))
        at = starts[:, None] + np.arange(WINDOW)
        rows.append(np.where(at < len(own), own[np.minimum(at, len(own) - 1)], -1))
        owner.append(np.full(len(starts), i))
    if not rows:
        return np.zeros((0, WINDOW), np.int32), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(owner)


def _recur(gates: np.ndarray, u: np.ndarray, real: np.ndarray, saved: list | None = None) -> np.ndarray:
    """Hidden states of a gated recurrent unit over (steps, windows, gates)."""
    size = u.shape[0]
    h = np.zeros((gates.shape[1], size), np.float32)
    out = np.empty((*gates.shape[:2], size), np.float32)
    for t in range(len(gates)):
        own = h @ u
        both = _sigmoid(gates[t, :, : 2 * size] + own[:, : 2 * size])
        update, reset = both[:, :size], both[:, size:]
        new = np.tanh(gates[t, :, 2 * size:] + reset * own[:, 2 * size:])
        if saved is not None:
            saved.append((h, update, reset, new, own[:, 2 * size:]))
        h = np.where(real[t], new + update * (h - new), h)
        out[t] = h
    return out


def _recur_back(down: np.ndarray, saved: list, u: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates' inputs and of ``u``."""
    d_gates, d_u, carried = np.empty((*down.shape[:2], u.shape[1]), np.float32), np.zeros_like(u), 0.0
    for t in range(len(down) - 1, -1, -1):
        h, update, reset, new, own = saved[t]
        flow = down[t] + carried
        live = np.where(real[t], flow, 0)
        d_new = live * (1 - update) * (1 - new * new)
        d_update = live * (h - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_gates[t] = np.concatenate((d_update, d_reset, d_new), axis=1)
        d_own = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
        d_u += h.T @ d_own
        carried = live * update + np.where(real[t], 0, flow) + d_own @ u.T
    return d_gates, d_u


def _forward(p: Params, gates: np.ndarray, rows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Log-odds of each window; ``gates`` has the input to both directions for each word id."""
    real = (rows.T >= 0)[:, :, None]
    inputs, half = gates[rows.T], gates.shape[1] // 2
    saved: tuple = ([], []) if keep is not None else (None, None)
    ahead = _recur(inputs[:, :, :half], p["ahead"], real, saved[0])
    back = _recur(inputs[::-1, :, half:], p["back"], real[::-1], saved[1])[::-1]
    states = np.concatenate((ahead, back), axis=2)
    seen = np.tanh(states @ p["look"])
    weights = np.exp(np.where(real[:, :, 0], seen @ p["weigh"], -30))
    weights /= weights.sum(0)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    if keep is not None:
        keep.update(real=real, saved=saved, states=states, seen=seen, weights=weights, pooled=pooled, half=half)
    return pooled @ p["out"] + p["bias"][0]


def _gradients(p: Params, words: Words, vectors: np.ndarray, rows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Params:
    k: dict = {}
    gates = vectors @ p["inputs"] + p["offsets"]
    d_odds = ((_sigmoid(_forward(p, gates, rows, k)) - target) * weight / weight.sum()).astype(np.float32)
    states, weights = k["states"], k["weights"]
    g = {"out": k["pooled"].T @ d_odds, "bias": d_odds.sum(keepdims=True)}
    d_pooled = d_odds[:, None] * p["out"]
    d_states = weights[:, :, None] * d_pooled
    d_weights = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = weights * (d_weights - (weights * d_weights).sum(0))
    g["weigh"] = np.einsum("tba,tb->a", k["seen"], d_score)
    d_seen = d_score[:, :, None] * p["weigh"] * (1 - k["seen"] ** 2)
    g["look"] = np.einsum("tbh,tba->ha", states, d_seen)
    d_states = d_states + d_seen @ p["look"].T
    a, g["ahead"] = _recur_back(d_states[:, :, :_HIDDEN], k["saved"][0], p["ahead"], k["real"])
    b, g["back"] = _recur_back(d_states[::-1, :, _HIDDEN:], k["saved"][1], p["back"], k["real"][::-1])
    d_gates = np.concatenate((a, b[::-1]), axis=2)[k["real"][:, :, 0]]
    at = rows.T[k["real"][:, :, 0]]
    g["inputs"], g["offsets"] = vectors[at].T @ d_gates, d_gates.sum(0)
    used, place = np.unique(at, return_inverse=True)
    d_vectors = np.zeros((len(used), 2 * _DIM), np.float32)
    np.add.at(d_vectors, place, d_gates @ p["inputs"].T)
    g["words"], g["characters"] = np.zeros_like(p["words"]), np.zeros_like(p["characters"])
    np.add.at(g["words"], words.slots[used], d_vectors[:, :_DIM])
    owner = np.repeat(np.arange(len(used)), words.sizes[used] + 2)
    spot = words.begin[used][owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
    np.add.at(g["characters"], words.triples[spot], (d_vectors[:, _DIM:] / words.sizes[used][:, None])[owner])
    return g


def _odds(p: Params, gates: np.ndarray, rows: np.ndarray, block: int = 2048) -> np.ndarray:
    return np.concatenate([_forward(p, gates, rows[i:i + block]) for i in range(0, len(rows), block)] or [np.zeros(0)])


def fit(texts: list[str], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Params:
    """Train on whole-document labels: each document teaches by its worst window, and one other if it is not toxic."""
    rng = np.random.default_rng(seed)
    def start(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)
    p = {"words": 10 * start(_SLOTS, _DIM), "characters": 30 * start(_SLOTS, _DIM), "inputs": start(2 * _DIM, 6 * _HIDDEN),
         "offsets": np.zeros(6 * _HIDDEN, np.float32), "ahead": start(_HIDDEN, 3 * _HIDDEN), "back": start(_HIDDEN, 3 * _HIDDEN),
         "look": start(2 * _HIDDEN, _ATTENTION), "weigh": start(_ATTENTION), "out": 0.3 * start(2 * _HIDDEN),
         "bias": np.full(1, -1.0, np.float32)}
    words = Words(texts)
    rows, owner = windows(words.ids)
    if not len(rows):
        return p
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    count = np.diff(np.append(first, len(owner)))
    label = np.asarray(toxic, np.float32)[owner[first]]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    step = 0
    for epoch in range(epochs):
        gates = words.vectors(p).astype(np.float32) @ p["inputs"] + p["offsets"]
        odds = _odds(p, gates, rows) if epoch else rng.random(len(rows))
        worst = np.lexsort((-odds, owner))[first]
        other = first + rng.integers(0, count)
        chosen = np.concatenate((worst, other[label == 0]))
        target = np.concatenate((label, np.zeros(int((label == 0).sum()), np.float32)))
        for part in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // 48)):
            vectors = words.vectors(p).astype(np.float32) if len(words.begin) < 4000 else _some(words, p, rows[chosen[part]])
            g = _gradients(p, words, vectors, rows[chosen[part]], target[part], np.ones(len(part), np.float32))
            step += 1
            rate = 0.02 * min(1, 2 * (1 - epoch / epochs))
            for k, v in p.items():
                m, s = moments[k]
                m += 0.1 * (g[k] - m)
                s += 0.01 * (g[k] ** 2 - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return p


def _some(words: Words, p: Params, rows: np.ndarray) -> np.ndarray:
    """Vectors of the words in ``rows`` only; the rest stay zero."""
    used = np.unique(rows[rows >= 0])
    owner = np.repeat(np.arange(len(used)), words.sizes[used] + 2)
    begin = np.searchsorted(owner, np.arange(len(used)))
    spot = words.begin[used][owner] + np.arange(len(owner)) - begin[owner]
    out = np.zeros((len(words.begin), 2 * _DIM), np.float32)
    out[used, :_DIM] = p["words"][words.slots[used]]
    out[used, _DIM:] = np.add.reduceat(p["characters"][words.triples[spot]], begin, axis=0) / words.sizes[used][:, None]
    return out


def score(p: Params, texts: list[str]) -> np.ndarray:
    """Toxicity of each text from 0 to 1: that of its worst window; 0 for a text without words."""
    words = Words(texts)
    rows, owner = windows(words.ids)
    out = np.zeros(len(texts))
    gates = words.vectors(p).astype(np.float32) @ p["inputs"] + p["offsets"]
    np.maximum.at(out, owner, _sigmoid(_odds(p, gates, rows)))
    return out


def held_out(doc_id: str):
    """Whether a document is never used for fitting, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_PARTS == 0


def training_sample(documents: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``FIT_TOXIC`` + ``FIT_OTHER`` labelled documents that are not held out."""
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for y, n in ((1, FIT_TOXIC), (0, FIT_OTHER))]
    short = documents.select("doc_id", "text").where(F.length("text").between(1, MAX_FIT_CHARS))
    sample = short.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").dropDuplicates(["doc_id"])
    rows = sample.select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    return rows["text"].tolist(), rows["toxic"].to_numpy()


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``documents``.

    Only the text decides a score. All overlapping windows of the whole text are
    read. Null and empty texts score 0; rows without ``doc_id`` are scored like
    any other; without labels the network stays untrained. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    model = fit(*training_sample(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score(model, part.column("text").to_pylist()))],
                                                 ["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
