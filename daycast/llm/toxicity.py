"""Score texts for toxicity with a small recurrent network.

A bidirectional gated recurrent network reads windows of words. Each word enters
as a learned vector of its own, if it is known, and as the mean of the learned
vectors of its character trigrams, so that unknown spellings count too. Long words,
such as whole sentences in scripts without spaces, enter in pieces. Attention
pools the states of a window, and a text scores as high as its worst window:
windows overlap and cover the whole text.

The network is trained in NumPy on a bounded sample of labelled texts. Texts are
labelled as a whole, so the window that speaks most for a text's label by its
word counts stands for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.text import Words, find_words, mix, pieces

WINDOW, STEP = 64, 48
#: Bytes of a word that take one place in a window.
PIECE = 40
#: Labelled texts of each class to learn from at most.
SAMPLE = 1500
KNOWN_WORDS, TRIGRAMS = 2000, 4096
WORD_SIZE, CHAR_SIZE, STATE = 6, 4, 8
EPOCHS, BATCH, RATE = 8, 64, 0.01

Weights = dict[str, np.ndarray]


class Inputs(NamedTuple):
    """The distinct words of some texts as the network sees them, and the texts as rows of them."""

    known: np.ndarray  # 1 + place in the vocabulary, 0 if unknown
    trigrams: np.ndarray  # buckets of the character trigrams of all words, one after the other
    first: np.ndarray  # where each word's trigrams begin
    rows: np.ndarray  # the word in each place of the texts


def sigmoid(x: np.ndarray) -> np.ndarray:
    half = np.tanh(x * np.float32(0.5))
    half += 1
    half *= np.float32(0.5)
    return half


def cut_words(texts: Iterable[str | None]) -> Words:
    """The words of some texts, those of more than ``PIECE`` bytes as several."""
    w = find_words(texts)
    parts = -(-(w.ends - w.starts) // PIECE)
    if parts.max(initial=1) == 1:
        return w
    before = np.r_[0, np.cumsum(parts)]
    turn = np.arange(before[-1]) - np.repeat(before[:-1], parts)
    starts = np.repeat(w.starts, parts) + turn * PIECE
    whole_ends = np.repeat(w.ends, parts)
    ends, hashes = np.minimum(starts + PIECE, whole_ends), np.repeat(w.hashes, parts)
    # Equal pieces have equal trigrams: the bytes on either side are part of the hash, unless they are white space.
    cut = np.flatnonzero(np.repeat(parts, parts) > 1)
    codes = np.frombuffer(b" " + w.data.lower() + b" " * (PIECE + 1), np.uint8)
    key = np.where(turn[cut] > 0, codes[starts[cut]], 0).astype(np.uint64)
    for k in range(PIECE + 1):
        at = starts[cut] + k
        key = mix(key * np.uint64(257) + np.where(at < np.minimum(ends[cut] + 1, whole_ends[cut]), codes[at + 1], 0).astype(np.uint64))
    hashes[cut] = key
    return Words(hashes, starts, ends, before[w.first], w.data, w.offsets)


def read_words(w: Words, vocabulary: np.ndarray) -> Inputs:
    hashes, place, rows = np.unique(w.hashes, return_index=True, return_inverse=True)
    at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = np.where(vocabulary[at] == hashes, at + 1, 0) if len(vocabulary) else np.zeros(len(hashes), np.int64)
    starts, lengths = w.starts[place], w.ends[place] - w.starts[place]
    first = np.r_[0, np.cumsum(lengths)[:-1]][: len(lengths)]
    at = np.repeat(starts - first, lengths) + np.arange(lengths.sum())
    codes = np.frombuffer(b" " + w.data.lower() + b" ", np.uint8).astype(np.uint64)
    trigrams = mix((codes[at] << np.uint64(16)) | (codes[at + 1] << np.uint64(8)) | codes[at + 2]) % np.uint64(TRIGRAMS)
    return Inputs(known, trigrams.astype(np.int64), first, rows)


def word_vectors(weights: Weights, x: Inputs) -> np.ndarray:
    if not len(x.known):
        return np.zeros((0, WORD_SIZE + CHAR_SIZE), np.float32)
    sizes = np.diff(np.r_[x.first, len(x.trigrams)]).astype(np.float32)
    chars = np.add.reduceat(weights["chars"][x.trigrams], x.first, axis=0) / sizes[:, None]
    return np.concatenate([weights["words"][x.known], chars], axis=1)


def cut_windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all texts: the text, the first word and the word count of each."""
    sizes = np.diff(first)
    windows = 1 + np.maximum(-(-(sizes - WINDOW) // STEP), 0)
    text = np.repeat(np.arange(len(sizes)), windows)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = first[text] + turn * STEP
    return text, start, np.minimum(first[text + 1] - start, WINDOW)


def forward(weights: Weights, vectors: np.ndarray, rows: np.ndarray, valid: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """The logit of each window. ``rows`` has the word in each place, ``valid`` whether there is one."""
    states, steps = [], []
    for side in ("f", "b"):
        inputs = vectors @ weights[f"in_{side}"] + weights[f"bias_{side}"]
        h, own = np.zeros((len(rows), STATE), np.float32), [None] * rows.shape[1]
        out = np.zeros((rows.shape[1], len(rows), STATE), np.float32)
        for t in range(rows.shape[1]) if side == "f" else reversed(range(rows.shape[1])):
            x, u = inputs[rows[:, t]], h @ weights[f"state_{side}"]
            gates = sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
            update, reset = gates[:, :STATE] * valid[:, t, None], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
            if keep:
                own[t] = (h, update, reset, new, u[:, 2 * STATE :])
            h = h + update * (new - h)
            out[t] = h
        states.append(out)
        steps.append(own)
    both = np.concatenate(states, axis=2)
    scores = np.where(valid.T, both @ weights["attend"], -1e9)
    share = np.exp(scores - scores.max(axis=0)).astype(np.float32)
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", share, both)
    return pooled @ weights["out"] + weights["out_bias"][0], {"steps": steps, "both": both, "share": share, "pooled": pooled}


def gradients(weights: Weights, x: Inputs, rows: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> tuple[Weights, float]:
    """Gradients of the mean logistic loss of some windows, and the loss."""
    vectors = word_vectors(weights, x)
    logits, kept = forward(weights, vectors, rows, valid, keep=True)
    error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    both, share, pooled = kept["both"], kept["share"], kept["pooled"]
    grad: Weights = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["out"]
    to_scores = share * (np.einsum("tnh,nh->tn", both, to_pooled) - (pooled * to_pooled).sum(axis=1))
    grad["attend"] = np.einsum("tn,tnh->h", to_scores, both)
    to_both = share[:, :, None] * to_pooled + to_scores[:, :, None] * weights["attend"]
    to_vectors = np.zeros_like(vectors)
    for k, side in enumerate(("f", "b")):
        to_states, recurrent = to_both[:, :, k * STATE : (k + 1) * STATE], weights[f"state_{side}"]
        to_inputs = np.zeros((len(vectors), 3 * STATE), np.float32)
        grad[f"state_{side}"] = np.zeros_like(recurrent)
        to_h = np.zeros((len(rows), STATE), np.float32)
        for t in reversed(range(rows.shape[1])) if side == "f" else range(rows.shape[1]):
            h, update, reset, new, u = kept["steps"][k][t]
            to_h = to_h + to_states[t]
            to_new = to_h * update * (1 - new**2)
            # An empty place has update 0 and lets nothing through.
            to_update = to_h * (new - h) * update * (1 - update)
            to_reset = to_new * u * reset * (1 - reset)
            to_x = np.concatenate([to_update, to_reset, to_new], axis=1)
            to_u = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
            np.add.at(to_inputs, rows[:, t], to_x)
            grad[f"state_{side}"] += h.T @ to_u
            to_h = to_h * (1 - update) + to_u @ recurrent.T
        grad[f"in_{side}"], grad[f"bias_{side}"] = vectors.T @ to_inputs, to_inputs.sum(axis=0)
        to_vectors += to_inputs @ weights[f"in_{side}"].T
    grad["words"], grad["chars"] = np.zeros_like(weights["words"]), np.zeros_like(weights["chars"])
    np.add.at(grad["words"], x.known, to_vectors[:, :WORD_SIZE])
    sizes = np.diff(np.r_[x.first, len(x.trigrams)])
    np.add.at(grad["chars"], x.trigrams, np.repeat(to_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
    return grad, float(np.logaddexp(0, np.where(labels > 0, -logits, logits)).mean())


def _log_odds(key: np.ndarray, text: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    """How much each key speaks for label 1, by the texts that hold it."""
    seen = pd.DataFrame({"key": key, "text": text}).drop_duplicates()
    seen["toxic"] = labels[seen["text"].to_numpy()]
    count = seen.groupby("key")["toxic"].agg(["sum", "size"])
    toxic, clean = (count["sum"] + 0.5) / (labels.sum() + 1), (count["size"] - count["sum"] + 0.5) / ((1 - labels).sum() + 1)
    return pd.DataFrame({"odds": np.log(toxic / clean), "gap": (toxic - clean).abs(), "n": count["size"]})


def _places(w: Words, start: np.ndarray, size: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    valid = np.arange(WINDOW) < size[:, None]
    at = np.where(valid, start[:, None] + np.arange(WINDOW), 0)
    return rows[at] if len(rows) else at, valid


def text_scores(weights: Weights, texts: list[str | None]) -> np.ndarray:
    """The logit of the worst window of each text; one without words has the lowest of all."""
    w = cut_words(texts)
    out = np.full(len(texts), -20.0)
    if len(w.hashes):
        x = read_words(w, weights["vocabulary"])
        vectors = word_vectors(weights, x)
        text, start, size = cut_windows(w.first)
        text, start, size = text[size > 0], start[size > 0], size[size > 0]
        for a in range(0, len(text), 2048):
            part = slice(a, a + 2048)
            np.maximum.at(out, text[part], forward(weights, vectors, *_places(w, start[part], size[part], x.rows))[0])
    return out


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> Weights:
    """Learn to tell texts with label 1 from those with label 0."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    w = cut_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(w.first))
    odds = _log_odds(w.hashes, owner, labels)
    telling = odds[odds["n"] >= 3].nlargest(KNOWN_WORDS, "gap").sort_index()
    vocabulary = telling.index.to_numpy(np.uint64)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    weights: Weights = {"words": draw(len(vocabulary) + 1, WORD_SIZE) * 0.3, "chars": draw(TRIGRAMS, CHAR_SIZE) * 0.3, "attend": draw(2 * STATE), "out": draw(2 * STATE), "out_bias": draw(1) * 0}
    weights["words"][1:, 0] = telling["odds"] / 4
    for side in ("f", "b"):
        weights |= {f"in_{side}": draw(WORD_SIZE + CHAR_SIZE, 3 * STATE), f"state_{side}": draw(STATE, 3 * STATE), f"bias_{side}": draw(3 * STATE) * 0}
    x = read_words(w, vocabulary)
    # The window with the largest sum of log odds stands for a text; clean texts also give one at random.
    speaks = np.r_[0, np.cumsum(np.r_[0, telling["odds"].to_numpy()][x.known][x.rows])]
    text, start, size = cut_windows(w.first)
    value = speaks[start + size] - speaks[start]
    order = np.lexsort((value, text))
    top = order[np.r_[text[order][1:] != text[order][:-1], True]]
    other = order[np.r_[True, text[order][1:] != text[order][:-1]]]
    chosen = np.concatenate([top, other[labels[text[other]] == 0]])
    chosen = chosen[size[chosen] > 0]
    rows, valid = _places(w, start[chosen], size[chosen], x.rows)
    target = labels[text[chosen]]
    names = [k for k in weights]
    mean, spread, turn = {k: np.zeros_like(weights[k]) for k in names}, {k: np.zeros_like(weights[k]) for k in names}, 0
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // BATCH)):
            own, at = np.unique(rows[part], return_inverse=True)
            sizes = np.diff(np.r_[x.first, len(x.trigrams)])[own]
            first = np.cumsum(sizes) - sizes
            few = Inputs(x.known[own], x.trigrams[np.repeat(x.first[own] - first, sizes) + np.arange(sizes.sum())], first, own)
            grad, _ = gradients(weights, few, at.reshape(rows[part].shape), valid[part], target[part])
            turn += 1
            for k in names:
                mean[k] += 0.1 * (grad[k] - mean[k])
                spread[k] += 0.001 * (grad[k] ** 2 - spread[k])
                weights[k] = (weights[k] - RATE * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(spread[k] / (1 - 0.999**turn)) + 1e-6)).astype(np.float32)
    weights["vocabulary"] = vocabulary
    # Long texts have many windows, so the boundary is set where whole texts are told apart best.
    score = text_scores(weights, texts)
    order = np.argsort(score)
    wrong = np.cumsum(labels[order]) + (1 - labels).sum() - np.cumsum(1 - labels[order])
    best = np.flatnonzero(wrong == wrong.min())
    k = best[len(best) // 2]
    weights["out_bias"] = weights["out_bias"] - np.float32((score[order[k]] + score[order[min(k + 1, len(order) - 1)]]) / 2)
    return weights


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Weights:
    """Train on at most ``sample`` labelled texts of each class, drawn by the hash of their id.

    Rows without a label or text teach nothing. Without texts of both classes
    there is nothing to tell apart, and every text scores 0.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    # Only ids are ordered; the texts of those chosen, 2 * sample at most, are fetched afterwards.
    ids = documents.where(F.length("text") > 0).select("doc_id").join(known, "doc_id").distinct()
    clean, toxic = (ids.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1))
    # Ids go from Spark to Spark: rows made in the driver would start Python workers of their own, which stay beside those that score.
    drawn = F.broadcast(clean.unionByName(toxic))
    rows = documents.where(F.length("text") > 0).select("doc_id", "text").join(drawn, "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    if len({r.toxic for r in rows}) < 2:
        return {}
    return train([r.text for r in rows], np.array([r.toxic for r in rows]))


def score_texts(documents: DataFrame, weights: Weights, column: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row as a new column; null and empty texts score lowest."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(weights)
    names = documents.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in pieces(batches, chars=1_000_000):
            values = sigmoid(text_scores(shared.value, rows["text"].tolist())) if shared.value else np.zeros(len(rows))
            yield rows[names].assign(**{column: values})

    return documents.mapInPandas(score, f"{fields}, `{column}` double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for measuring: a fifth, by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from the labels that are not held out."""
    weights = learn(documents.where(~held_out()), labels)
    scored = score_texts(documents.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
