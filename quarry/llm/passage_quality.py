"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages with one label. Every passage is encoded, a gated attention
network weighs the passages, and the weighted sum of their encodings gives the score. Encoder,
attention and output layer are trained together from document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quarry.llm.features import WordTable, labelled_sample, slices, sum_by_word, word_grams
from quarry.session import ship_package
from quarry.sources.tables import read_table

BUCKETS = 512
ENCODED = 16
ATTENTION = 8
PASSAGE_WORDS = 40
#: Passages that one text gives to the training at most; scores use all.
MAX_PASSAGES = 32


def passage_starts(words: int) -> np.ndarray:
    """Where a text's passages of 40 words start; the last may be shorter."""
    return np.arange(0, max(1, words), PASSAGE_WORDS)


def training_words(words: list[bytes]) -> list[bytes]:
    """The words of 32 passages spread evenly over a text, or all words of a shorter one."""
    starts = passage_starts(len(words))
    if len(starts) <= MAX_PASSAGES:
        return words
    return [w for i in np.linspace(0, len(starts) - 1, MAX_PASSAGES).astype(int) for w in words[starts[i] : starts[i] + PASSAGE_WORDS]]


def repeated_share(same: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of each passage's words, the share that equals the word before it."""
    return np.add.reduceat(same, starts) / np.diff([*starts, len(same)])


class AttentionModel:
    """Passage encoder, gated attention and output layer, in NumPy."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {
            "encode": normal(BUCKETS + 1, ENCODED), "shift": np.zeros(ENCODED), "gate_v": normal(ENCODED, ATTENTION), "gate_u": normal(ENCODED, ATTENTION),
            "attend": normal(ATTENTION), "out": normal(ENCODED), "bias": np.zeros(1),
        }

    def forward(self, projected: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags whose passages begin at ``starts``, with all values in between."""
        p, sizes = self.p, np.diff([*starts, len(projected)])
        h = np.tanh(projected + p["shift"])
        v, u = np.tanh(h @ p["gate_v"]), 1 / (1 + np.exp(-(h @ p["gate_u"])))
        weight = np.exp((v * u) @ p["attend"])
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        bag = np.add.reduceat(weight[:, None] * h, starts)
        return {"h": h, "v": v, "u": u, "weight": weight, "bag": bag, "sizes": sizes, "score": 1 / (1 + np.exp(-(bag @ p["out"] + p["bias"])))}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the bags."""
        p, f = self.p, self.forward(x @ self.p["encode"], starts)
        error = (f["score"] - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * p["out"], f["sizes"], axis=0)
        pull = ((f["h"] - np.repeat(f["bag"], f["sizes"], axis=0)) * to_bag).sum(axis=1) * f["weight"]
        to_v = pull[:, None] * p["attend"] * f["u"] * (1 - f["v"] ** 2)
        to_u = pull[:, None] * p["attend"] * f["v"] * f["u"] * (1 - f["u"])
        to_h = (f["weight"][:, None] * to_bag + to_v @ p["gate_v"].T + to_u @ p["gate_u"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ to_h, "shift": to_h.sum(axis=0), "gate_v": f["h"].T @ to_v, "gate_u": f["h"].T @ to_u,
            "attend": (f["v"] * f["u"]).T @ pull, "out": f["bag"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 15, batch: int = 64, rate: float = 0.01, decay: float = 1e-4, seed: int = 12) -> None:
        """Adam over shuffled batches of bags; afterwards the model takes unscaled features."""
        rng = np.random.default_rng(seed)
        everything = np.concatenate(bags)
        scale = 1 / (everything.std(axis=0) + 1e-3)
        first, second, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                chosen = [bags[j] for j in order[i : i + batch]]
                starts = np.cumsum([0, *map(len, chosen[:-1])])
                step += 1
                for k, g in self.gradients(np.concatenate(chosen) * scale, starts, labels[order[i : i + batch]]).items():
                    g = g + decay * self.p[k]
                    first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g**2
                    self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
        self.p["encode"] = self.p["encode"] * scale[:, None]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            words = training_words((text or b"").split())
            starts = passage_starts(len(words))
            word, bucket = word_grams(words, BUCKETS)
            passage = np.searchsorted(starts, word, "right") - 1
            grams = np.bincount(passage * BUCKETS + bucket, minlength=len(starts) * BUCKETS).reshape(-1, BUCKETS)
            shares = grams / np.maximum(1, grams.sum(axis=1, keepdims=True))
            same = np.fromiter(map(bytes.__eq__, words, [b"", *words[:-1]]), np.float32, len(words)) if words else np.zeros(1)
            rows.append(np.column_stack([shares, repeated_share(same, starts)]).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "bag"])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> AttentionModel | None:
    """Fit the model on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label``).

    At most about ``per_label`` texts with label 1 and as many with label 0 take part, each with
    at most 32 passages. Other labels and NULLs are passed over. Without both
    labels there is nothing to tell apart, and no model.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = F.broadcast(labelled_sample(known, "label", per_label))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text").limit(4 * per_label)
    sample = rows.mapInArrow(_bags, "label int, bag binary").toPandas()
    found = sample["label"].to_numpy(float)
    if len(set(found)) < 2:
        return None
    model = AttentionModel()
    model.fit([np.frombuffer(b, np.float32).reshape(-1, BUCKETS + 1) for b in sample["bag"]], found)
    return model


def quality_score(model: AttentionModel | None):
    """A column function that scores whole texts from 0 to 1; NULL counts as an empty text.

    Without a model every text gets 0.5.
    """

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(lambda words: sum_by_word(words, model.p["encode"][:-1]), ENCODED + 1) if model else None
        for batch in slices(pa.RecordBatch.from_arrays([texts], ["text"]) for texts in batches):
            if model is None:
                yield pa.array(np.full(len(batch), 0.5))
                continue
            words = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found, lengths = table.look_up(words)
            begins = np.cumsum(lengths) - lengths
            starts = [passage_starts(n) for n in lengths]
            projected, repeated = np.zeros((sum(map(len, starts)), ENCODED + 1)), np.zeros(sum(map(len, starts)))
            filled = np.repeat(lengths > 0, [len(s) for s in starts])
            if len(found):
                at = np.concatenate([b + s for b, s, n in zip(begins, starts, lengths) if n])
                same = np.concatenate([[False], found[1:] == found[:-1]])
                same[begins[lengths > 0]] = False
                repeated[filled] = repeated_share(same.astype(float), at)
                for i in range(0, len(at), 20_000):
                    part = at[i : i + 20_000]
                    end = at[i + 20_000] if i + 20_000 < len(at) else len(found)
                    projected[np.flatnonzero(filled)[i : i + len(part)]] = np.add.reduceat(table.rows[found[part[0] : end]], part - part[0])
            bags = np.cumsum([0, *(len(s) for s in starts[:-1])])
            encoded = projected[:, :-1] / np.maximum(1, projected[:, -1:]) + repeated[:, None] * model.p["encode"][-1]
            yield pa.array(model.forward(encoded, bags)["score"])

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(scores, "double")


def with_quality(docs: DataFrame, model: AttentionModel | None, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, from the whole of ``text``."""
    ship_package(docs.sparkSession)
    return docs.withColumn(score, quality_score(model)(F.col("text")))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Train on the documents whose id has a label and does not belong to the held-out third."""
    return train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("label")))


def held_out():
    """Whether an id belongs to the third that is kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; predictions are 1 from a score of 0.5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
