"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document has a label. Every passage is
encoded from hashed runs of two and three bytes. Gated attention weights, learnt from
the document labels, say how much each passage matters; the document's score comes
from its weighted passage representation. So junk in one part of a text can decide.

The model is fitted on the driver, on a bounded sample of labelled documents. Scoring
covers every passage of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlab.llm.arrays import by_size, mix, text_buffer, word_spans

PASSAGE_WORDS = 128
BUCKETS = 512
HIDDEN = 24
#: Passages encoded at a time.
_GROUP = 512


def passages(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encoded passages of a column of texts, and the index of each text's first passage and the end.

    A passage is ``PASSAGE_WORDS`` words with the white space between them. Texts
    without words have one passage, of zeros.
    """
    data, offsets = text_buffer(text)
    starts, ends, first = word_spans(data, offsets)
    counts = np.maximum(1, -(-np.diff(first) // PASSAGE_WORDS))
    begin = np.concatenate(([0], np.cumsum(counts)))
    number = np.arange(begin[-1]) - np.repeat(begin[:-1], counts)
    lo = np.repeat(first[:-1], counts) + number * PASSAGE_WORDS
    hi = np.minimum(lo + PASSAGE_WORDS, np.repeat(first[1:], counts))
    out = np.zeros((begin[-1], BUCKETS), np.float32)
    for at in range(0, len(out), _GROUP):
        rows = np.flatnonzero(hi[at: at + _GROUP] > lo[at: at + _GROUP]) + at
        if not len(rows):
            continue
        a, b = starts[lo[rows]], ends[hi[rows] - 1]
        size = b - a
        spot = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        letters = data[spot].astype(np.uint64)
        left = np.repeat(b, size) - spot  # bytes up to the end of the passage
        row = np.repeat(np.arange(len(rows)), size)
        two = letters[:-1] | (letters[1:] << np.uint64(8)) if len(letters) > 1 else letters[:0]
        three = two[:-1] | (letters[2:] << np.uint64(16)) if len(letters) > 2 else letters[:0]
        counted = np.zeros(len(rows) * BUCKETS)
        for width, runs in ((2, two), (3, three | np.uint64(1 << 24))):
            inside = left[: len(runs)] >= width
            bucket = (_BUCKET[width][runs[inside]] if width == 2 else (mix(runs[inside]) % np.uint64(BUCKETS))).astype(np.int64)
            counted += np.bincount(row[: len(runs)][inside] * BUCKETS + bucket, minlength=len(counted))
        counted = np.sqrt(counted.reshape(len(rows), BUCKETS))
        out[rows] = counted / np.maximum(1e-9, np.linalg.norm(counted, axis=1, keepdims=True))
    return out, begin


_BUCKET = {2: mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(BUCKETS)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: passage encoder, attention (tanh and gate), attention vector, output.

    ``good`` is the share of label 1 among the documents learnt from.
    """

    weights: dict[str, np.ndarray]
    good: float = 0.5

    @classmethod
    def new(cls, seed: int) -> AttentionModel:
        rnd = np.random.default_rng(seed)
        shapes = {"encode": (BUCKETS, HIDDEN), "shift": (HIDDEN,), "attend": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                  "focus": (HIDDEN,), "out": (HIDDEN,), "bias": ()}
        return cls({k: (rnd.normal(0, 1 / np.sqrt(s[0] if s else 1), s) * (k not in ("shift", "bias"))).astype(np.float32)
                    for k, s in shapes.items()})

    def forward(self, x: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of each bag; ``begin`` has the index of each bag's first passage and the end."""
        w = self.weights
        h = np.tanh(x @ w["encode"] * 4 + w["shift"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        energy = (t * g) @ w["focus"]
        bag = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        share = np.exp(energy - np.maximum.reduceat(energy, begin[:-1])[bag])
        share /= np.add.reduceat(share, begin[:-1])[bag]
        whole = np.add.reduceat(share[:, None] * h, begin[:-1], axis=0)
        return _sigmoid(whole @ w["out"] + w["bias"]), (h, t, g, bag, share, whole)

    def gradients(self, x: np.ndarray, begin: np.ndarray, label: np.ndarray, cost: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss for every weight."""
        w = self.weights
        score, (h, t, g, bag, share, whole) = self.forward(x, begin)
        d = (score - label) * cost / cost.sum()
        d_whole = d[:, None] * w["out"]
        d_share = (h * d_whole[bag]).sum(axis=1)
        d_energy = share * (d_share - np.add.reduceat(share * d_share, begin[:-1])[bag])
        d_t = d_energy[:, None] * w["focus"] * g * (1 - t * t)
        d_g = d_energy[:, None] * w["focus"] * t * g * (1 - g)
        d_h = (share[:, None] * d_whole[bag] + d_t @ w["attend"].T + d_g @ w["gate"].T) * (1 - h * h)
        return {"encode": x.T @ d_h * 4, "shift": d_h.sum(axis=0), "attend": h.T @ d_t, "gate": h.T @ d_g,
                "focus": (t * g).T @ d_energy, "out": whole.T @ d, "bias": d.sum()}

    def fit(self, x: np.ndarray, begin: np.ndarray, label: np.ndarray, epochs: int, seed: int) -> None:
        """Adam over shuffled batches of bags; both labels weigh the same in total."""
        rnd = np.random.default_rng(seed)
        self.good = float(np.clip(label.mean(), 0.01, 0.99))
        cost = np.where(label == 1, 0.5 / self.good, 0.5 / (1 - self.good))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rnd.permutation(len(label))
            for lo in range(0, len(order), 64):
                bags = order[lo: lo + 64]
                size = begin[bags + 1] - begin[bags]
                own = np.concatenate(([0], np.cumsum(size)))
                rows = np.repeat(begin[bags] - own[:-1], size) + np.arange(own[-1])
                step += 1
                for k, d in self.gradients(x[rows], own, label[bags], cost[bags]).items():
                    d = d + 1e-5 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * d
                    second[k] = 0.999 * second[k] + 0.001 * d * d
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - 0.004 * move).astype(np.float32)


def _encoded(batches):
    for batch in by_size(batches, "text"):
        x, begin = passages(batch.column("text"))
        packed = [x[a:b].astype(np.float16).tobytes() for a, b in zip(begin, begin[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(packed, pa.binary())], names=["label", "x"])


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, sample_bytes: int = 64 << 20,
          epochs: int = 8, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> AttentionModel | None:
    """Fit a model on labelled documents: at most ``sample``, with at most ``sample_bytes`` of text.

    They are chosen by a hash of their id. Texts above a 64th of ``sample_bytes`` come last, the
    shortest first, so a long one takes no other's place. Labels are 0 or 1; rows with other labels or
    without an id, and labels without a document, are left out. Returns None if there is
    nothing to learn from.
    """
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).distinct())
    order = (F.xxhash64("_id", F.lit(seed)), "_id", "label")
    texts = (documents.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .join(known.orderBy(*order).limit(sample), "_id").groupBy("_id", "label").agg(F.min("text").alias("text")))
    size = F.octet_length("text").cast("long")
    sofar = F.sum(size).over(Window.orderBy(F.greatest(size, F.lit(sample_bytes // 64)), *order))
    rows = (texts.withColumn("sofar", sofar).where(F.col("sofar") <= sample_bytes)
            .select("label", "text").mapInArrow(_encoded, "label int, x binary").collect())
    if not rows:
        return None
    bags = [np.frombuffer(r.x, np.float16).reshape(-1, BUCKETS) for r in rows]
    model = AttentionModel.new(seed)
    model.fit(np.concatenate(bags).astype(np.float32), np.concatenate(([0], np.cumsum([len(b) for b in bags]))),
              np.array([r.label for r in rows], np.float32), epochs, seed)
    return model


def score(documents: DataFrame, model: AttentionModel | None, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the likelihood, from 0 to 1, that a document has label 1, were both labels equally frequent.

    Every passage of the whole text takes part. Null and empty texts get the score of an
    empty passage. Without a model all scores are 0.5. A column of that name is replaced.
    """
    rest = documents.drop(name)
    if model is None:
        return rest.withColumn(name, F.lit(0.5))
    schema = rest.withColumn(name, F.lit(0.0)).schema

    def run(batches):
        for batch in by_size(batches, text_col):
            found, _ = model.forward(*passages(batch.column(text_col)))
            yield batch.append_column(name, pa.array(found, pa.float64()))

    return rest.mapInArrow(run, schema)


def even_score(model: AttentionModel | None) -> float:
    """Score from which a document is at least as likely good as bad, labels being as frequent as in training.

    Scores weigh both labels equally. Where most documents are good, one with a score
    below 0.5 can still be more likely good than bad.
    """
    return 1 - model.good if model else 0.5


def for_training(id_col: Column) -> Column:
    """True for the two thirds of ids whose labels may be learnt; the rest is held out."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 != 1
