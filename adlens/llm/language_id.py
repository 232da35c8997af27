"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows, gives every byte a probability for each language from what stands
before and after it, and a document gets the mean over all its bytes. It is trained here, in numpy, by
backpropagation through time on windows of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.documents import keeps_columns
from adlens.llm.tokens import slices
from adlens.session import work_path
from adlens.sinks.writers import materialize
from adlens.sources.tables import read_table

WINDOW = 96
UNITS = 8
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 1_500
STEPS = 250
BATCH = 128
BLOCK = 2048
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read_windows(data: np.ndarray, w_in: np.ndarray, w_rec: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (time, window, unit) of a gated recurrent layer over bytes (time, window); ``keep`` gets the gates."""
    units = w_rec.shape[0]
    h = np.zeros((data.shape[1], units), np.float32)
    out = np.empty((*data.shape, units), np.float32)
    for t, byte in enumerate(data):
        x, r = w_in[byte], h @ w_rec
        zr = gate(x[:, : 2 * units] + r[:, : 2 * units])
        z, reset = zr[:, :units], zr[:, units:]
        new = np.tanh(x[:, 2 * units:] + reset * r[:, 2 * units:])
        if keep is not None:
            keep.append((h, z, reset, new, r[:, 2 * units:]))
        h = new + z * (h - new)
        out[t] = h
    return out


def through_time(data: np.ndarray, grad_out: np.ndarray, w_rec: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's two weight tables from those of its states."""
    units = w_rec.shape[0]
    g_in, g_rec = np.zeros((256, 3 * units), np.float32), np.zeros_like(w_rec)
    back = np.zeros_like(grad_out[0])
    for t in range(len(data) - 1, -1, -1):
        h, z, reset, new, rec = kept[t]
        g = grad_out[t] + back
        g_new = g * (1 - z) * (1 - new * new)
        g_x = np.concatenate([g * (h - new) * z * (1 - z), g_new * rec * reset * (1 - reset), g_new], 1)
        g_r = g_x.copy()
        g_r[:, 2 * units:] *= reset
        np.add.at(g_in, data[t], g_x)
        g_rec += h.T @ g_r
        back = g * z + g_r @ w_rec.T
    return g_in, g_rec


def position_probabilities(data: np.ndarray, model: dict, keep: tuple[list, list] | None = None):
    """Probabilities (time, window, language) for every byte, and the states they come from."""
    ahead = read_windows(data, model["in_f"], model["rec_f"], keep and keep[0])
    behind = read_windows(data[::-1], model["in_b"], model["rec_b"], keep and keep[1])[::-1]
    states = np.concatenate([ahead, behind], -1)
    score = states @ model["out"] + model["bias"]
    score = np.exp(score - score.max(-1, keepdims=True))
    return score / score.sum(-1, keepdims=True), states


def windows_of(raw: bytes) -> np.ndarray:
    """The bytes as rows of WINDOW; the last row is filled up with zeros."""
    data = np.frombuffer(raw, np.uint8)
    return np.pad(data, (0, -len(data) % WINDOW)).reshape(-1, WINDOW)


def train(texts: list[str], labels: list[str], steps: int = STEPS, seed: int = 3) -> dict:
    """Fit the network to labelled texts; the result holds its weights and the sorted labels."""
    rng, names = np.random.default_rng(seed), sorted(set(labels))
    rows = [(w, names.index(label)) for text, label in zip(texts, labels) for w in windows_of(text.encode())]
    data, target = np.stack([r[0] for r in rows]), np.array([r[1] for r in rows])
    by_label = [np.flatnonzero(target == i) for i in range(len(names))]
    init = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = {"in_f": init(256, 3 * UNITS), "in_b": init(256, 3 * UNITS), "rec_f": init(UNITS, 3 * UNITS), "rec_b": init(UNITS, 3 * UNITS),
             "out": init(2 * UNITS, len(names)), "bias": np.zeros(len(names), np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        # Every language has the same share of a batch, whatever its share of the sample.
        pick = np.concatenate([rng.choice(i, -(-BATCH // len(by_label))) for i in by_label])
        x, keep = data[pick].T, ([], [])
        p, states = position_probabilities(x, model, keep)
        p[:, np.arange(len(pick)), target[pick]] -= 1
        read = x > 0  # nothing is learned from the bytes that fill up a window
        share = np.bincount(target[pick], read.sum(0), len(names))
        p *= (read * (8 / len(names) / np.maximum(share, 1))[target[pick]])[..., None]
        g_states = p @ model["out"].T
        g = {"out": np.einsum("tbi,tbj->ij", states, p, optimize=True), "bias": p.sum((0, 1))}
        g["in_f"], g["rec_f"] = through_time(x, g_states[..., :UNITS], model["rec_f"], keep[0])
        g["in_b"], g["rec_b"] = through_time(x[::-1], g_states[::-1, :, UNITS:], model["rec_b"], keep[1])
        rate = 0.02 * (1 - step / (steps + 1))
        for k in model:  # Adam
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            model[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model | {"names": names}


def predict(texts: list[str | None], model: dict | None) -> Iterator[tuple[str, float]]:
    """Language and probability of each whole text; ``und`` and 0 for a text that is null or has no letter."""
    known = [bool(model and t and LETTER.search(t)) for t in texts]
    parts = [windows_of(t.encode()) for t, k in zip(texts, known) if k]
    if parts:
        data, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        total = np.zeros((len(parts), len(model["names"])))
        for i in range(0, len(data), BLOCK):
            x = np.ascontiguousarray(data[i: i + BLOCK].T)
            p = position_probabilities(x, model)[0]
            p *= (x > 0)[..., None]  # no vote for the bytes that fill up a window
            np.add.at(total, owner[i: i + BLOCK], p.sum(0))
        total /= np.maximum(total.sum(1, keepdims=True), 1e-30)
        best = iter(zip(total.argmax(1).tolist(), total.max(1).tolist()))
    for k in known:
        if k:
            i, score = next(best)
            yield model["names"][i], min(score, 1.0)
        else:
            yield UNKNOWN, 0.0


def labelled_sample(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> tuple[list[str], list[str]]:
    """Up to ``documents`` texts of each language, from each a passage of up to ``chars`` characters, and their labels."""
    lot = F.xxhash64("text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(lot, "text"))
    start = F.pmod(lot, F.greatest(F.length("text") - chars, F.lit(1)).cast("long")).cast("int") + 1
    rows = docs.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text").withColumn("rank", rank) \
        .where(F.col("rank") <= documents).select("lang", F.substr("text", start, F.lit(chars)).alias("text")).collect()
    rows = sorted(r for r in map(tuple, rows) if LETTER.search(r[1]))
    return [r[1] for r in rows], [r[0] for r in rows]


def learned(docs: DataFrame) -> dict | None:
    """The network fitted to the labelled texts among ``docs``; None if there are none."""
    texts, labels = labelled_sample(docs)
    return train(texts, labels) if texts else None


def with_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``; all other columns stay. Without a model, every document is ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))

    def run(batches):
        for part in slices(batches):
            found = list(predict(part.column("text").to_pylist(), shared.value))
            yield part.append_column("lang_pred", pa.array([f[0] for f in found], pa.string())).append_column(
                "score", pa.array([f[1] for f in found], pa.float64()))

    return kept.mapInArrow(run, f"{kept._jdf.schema().toDDL()}, lang_pred string, score double")


def held_out() -> Column:
    """A fifth of the documents, by checksum of doc_id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    return with_language(docs, learned(docs.where("NOT held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def least_score(found: DataFrame, languages: int) -> float:
    """The score under which a text is in none of the ``languages``, from all labelled texts in ``found`` (lang, lang_pred, score).

    An undecided network still gives its best language one part in as many as there are. The limit lies a quarter of
    the way from there to the lowest score of the labelled texts, as texts without a label may score lower.
    """
    chance = 1 / languages
    lowest = found.where((F.col("lang_pred") != UNKNOWN) & F.col("lang").isNotNull()).agg(F.min("score")).first()[0]
    return chance + max(0.0, (lowest or chance) - chance) / 4 - 1e-6


@keeps_columns
def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised: without a letter, or with a score as low as by chance, they go.

    Where no document is labelled there is nothing to recognise languages by, and every text with a letter stays.
    """
    model = learned(docs.where(~held_out())) or learned(docs)
    if not model:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    # Stored, so that no text is read by the network twice.
    found = materialize(with_language(docs, model), work_path(docs.sparkSession, "languages"))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score(found.where(held_out()), len(model["names"])))
    return found.where(known).select(*docs.columns)
