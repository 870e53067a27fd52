"""A quality classifier for documents that learns which passages matter.

Only whole documents are labelled, so each is a bag of passages.  Every
passage is encoded by its characters and the variety of its words.  A gated
attention layer, learned together with the classifier, weights the passages,
and the score is that of the weighted sum of their encodings (attention-based
multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.texts import measure_texts

#: Words of a passage.
PASSAGE_WORDS = 64
#: Byte values are counted in as many groups: ASCII characters alone, others by their low bits.
CHARACTER_GROUPS = 160
FEATURES = CHARACTER_GROUPS + 3


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and where each text's passages begin."""
    groups = np.arange(256)
    groups[128:] = 128 + groups[128:] % 32
    rows, starts = [], []
    for text in texts:
        starts.append(len(rows))
        words = text.split()
        for at in range(0, max(len(words), 1), PASSAGE_WORDS):
            part = words[at : at + PASSAGE_WORDS]
            joined = b"".join(part)
            counts = np.bincount(groups[np.frombuffer(joined, np.uint8)], minlength=CHARACTER_GROUPS)
            n = max(len(part), 1)
            rows.append(
                np.r_[np.sqrt(counts / max(len(joined), 1)), len(set(part)) / n, len(joined) / n / 10, n / PASSAGE_WORDS]
            )
    return np.array(rows, np.float32).reshape(-1, FEATURES), np.array(starts, np.int64)


@dataclass
class AttentionModel:
    """Weights of the encoder, of the gated attention and of the classifier."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def start(width: int = 24, attention: int = 12, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"enc": (FEATURES + 1, width), "v": (width, attention), "u": (width, attention)}
        shapes |= {"w": (attention,), "c": (width + 1,)}
        return AttentionModel({k: rng.normal(0, s[0] ** -0.5, s).astype(np.float32) for k, s in shapes.items()})

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.weights, np.c_[passages, np.ones(len(passages), np.float32)]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(passages)]))
        h = np.tanh(x @ w["enc"])
        t, g = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-(h @ w["u"])))
        logit = (t * g) @ w["w"]
        a = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-(z @ w["c"][:-1] + w["c"][-1])))
        return {"x": x, "bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}

    def gradients(self, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        w, bag, h, t, g, a = self.weights, f["bag"], f["h"], f["t"], f["g"], f["a"]
        error = (f["score"] - labels) / len(labels)
        to_z = error[:, None] * w["c"][:-1]
        along = np.einsum("ij,ij->i", to_z[bag], h)
        mean = np.bincount(bag, a * along, len(labels))[bag]
        to_logit = (a * (along - mean))[:, None] * w["w"]
        to_v, to_u = to_logit * g * (1 - t * t), to_logit * t * g * (1 - g)
        to_h = a[:, None] * to_z[bag] + to_v @ w["v"].T + to_u @ w["u"].T
        return {
            "enc": f["x"].T @ (to_h * (1 - h * h)),
            "v": h.T @ to_v,
            "u": h.T @ to_u,
            "w": (t * g).T @ (a * (along - mean)),
            "c": np.r_[f["z"].T @ error, error.sum()],
        }


def train(passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 2000, rate: float = 0.01) -> AttentionModel:
    """Fit a model with Adam in ``steps`` batches of up to 64 documents.

    The order is fixed, so equal data give an equal model.
    """
    model, rng = AttentionModel.start(), np.random.default_rng(11)
    first = {k: np.zeros_like(x) for k, x in model.weights.items()}
    second = {k: np.zeros_like(x) for k, x in model.weights.items()}
    ends, batches = np.r_[starts[1:], len(passages)], []
    for step in range(1, steps + 1):
        if not batches:
            batches = np.array_split(rng.permutation(len(starts)), -(-len(starts) // 64))
        chosen = batches.pop()
        sizes = ends[chosen] - starts[chosen]
        own = np.cumsum(sizes) - sizes
        rows = np.repeat(starts[chosen] - own, sizes) + np.arange(sizes.sum())
        found = model.gradients(model.forward(passages[rows], own), labels[chosen])
        for name, gradient in found.items():
            first[name] = 0.9 * first[name] + 0.1 * gradient
            second[name] = 0.999 * second[name] + 0.001 * gradient**2
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            model.weights[name] = (model.weights[name] - rate * (1 - step / steps) * move).astype(np.float32)
    return model


def held_out(id_column: str) -> F.Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    threshold: float = 0.3,
    sample_documents: int = 6000,
    sample_passages: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's quality ``score`` from 0 to 1, ``predicted`` label and whether it was ``held_out``.

    The model is fitted on at most ``sample_documents`` labelled documents
    that aren't held out, chosen by a hash of their ids, with at most
    ``sample_passages`` evenly spaced passages each; scoring reads every
    passage of every document.  Ids only choose the sample.  Rows without an
    id or a label aren't learned from.  NULL and empty texts are scored as one
    empty passage.  Without any labels every score is 0.5.
    """
    known = labels.select(F.col(f"`{id_column}`"), F.col(f"`{label_column}`").cast("int").alias("_label")).dropna()
    known = known.where(~held_out(id_column)).groupBy(id_column).agg(F.max("_label").alias("_label"))
    known = known.orderBy(F.xxhash64(F.col(f"`{id_column}`").cast("string")), F.col(f"`{id_column}`")).limit(sample_documents)

    def encode(texts: list[bytes]) -> tuple:
        passages, starts = encode_passages(texts)
        chosen = []
        for a, b in zip(starts, np.r_[starts[1:], len(passages)]):
            rows = np.unique(np.linspace(a, b - 1, min(b - a, sample_passages)).round().astype(int))
            chosen.append(passages[rows].tobytes())
        return (chosen,)

    # At most as many rows as the sample has documents, whatever the corpus holds.
    texts = docs.join(F.broadcast(known), id_column).select(
        F.struct(F.col(f"`{id_column}`"), "_label").alias("_key"), F.col(f"`{text_column}`").alias("_text")
    )
    rows = measure_texts(texts, "features binary", encode, "_key", "_text").limit(sample_documents).collect()
    rows.sort(key=lambda r: (r[0][0], r.features))
    model = AttentionModel.start()
    model.weights["c"][:] = 0
    if rows:
        bags = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
        sizes = np.array([len(b) for b in bags])
        model = train(np.concatenate(bags), np.cumsum(sizes) - sizes, np.array([r[0][1] for r in rows], np.float32))

    def measure(texts: list[bytes]) -> tuple:
        score = model.forward(*encode_passages(texts))["score"].astype(np.float64)
        return score, (score >= threshold).astype(np.int32)

    scored = measure_texts(docs, "score double, predicted int", measure, id_column, text_column)
    return scored.select(F.col(f"`{id_column}`"), held_out(id_column).alias("held_out"), "score", "predicted")
