"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over byte n-grams
learns to tell the languages with a one from those with a zero. A text goes to the language
whose codeword loses least against the classifiers' outputs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.features import WordTable, labelled_sample, slices, sum_by_word, word_grams
from quarry.session import ship_package
from quarry.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 2048


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 for each language.

    Up to five languages get every way to part them in two; more get random codewords that are
    long enough to stay far apart.
    """
    if languages <= 5:
        bits = np.arange(1, 2 ** max(0, languages - 1))
        return np.where((bits[None, :] >> np.arange(languages)[:, None]) & 1, 1, -1)
    width = max(15, int(np.ceil(10 * np.log2(languages))))
    codes = np.where(np.random.default_rng(seed).random((languages, width)) < 0.5, 1, -1)
    return codes[:, np.abs(codes.sum(axis=0)) < languages]


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    min_margin: float

    def decode(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest codeword, its probability, and whether another one is nearly as near."""
        losses = np.logaddexp(0, -4 * outputs[:, None, :] * self.codes[None]).sum(axis=2)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        score = odds[np.arange(len(odds)), best]
        second = np.sort(odds, axis=1)[:, -2] if odds.shape[1] > 1 else np.zeros(len(odds))
        return best, score, score - second < self.min_margin


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            grams = np.bincount(word_grams(text.lower().split(), BUCKETS)[1], minlength=BUCKETS)
            rows.append((grams / max(1, grams.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "features"])


def train(labelled: DataFrame, per_language: int = 1000, min_margin: float = 0.2, ridge: float = 0.01) -> LanguageModel | None:
    """Fit the bit classifiers on a sample of ``labelled`` (``lang``, ``text``).

    At most about ``per_language`` texts of each language take part, each as one vector of
    n-gram shares; they are the only rows that reach the driver. Rows without a language or
    text are passed over; with no row left there is no model.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sample = labelled_sample(rows, "lang", per_language).mapInArrow(_features, "lang string, features binary").toPandas()
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    codes = codewords(len(languages))
    x = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(len(sample), BUCKETS).astype(np.float64)
    y = codes[np.searchsorted(languages, sample["lang"].to_numpy(str))].astype(float)
    share = 1 / sample.groupby("lang")["lang"].transform("size").to_numpy()[:, None]
    share /= share.sum()
    mean, centre = (share * x).sum(axis=0), (share * y).sum(axis=0)
    spread = np.sqrt((share * (x - mean) ** 2).sum(axis=0)) + 1e-4
    z = (x - mean) / spread
    fitted = np.linalg.solve(z.T @ (share * z) + ridge * np.eye(BUCKETS), z.T @ (share * (y - centre)))
    weights = fitted / spread[:, None]
    return LanguageModel(languages, codes, weights, centre - mean @ weights, min_margin)


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    bits = model.codes.shape[1]
    table = WordTable(lambda words: sum_by_word(words, model.weights), bits + 1)
    for batch in slices(batches):
        text = batch.column("text")
        known = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
        words = [(t or b"").lower().split() for t in text.cast(pa.binary()).to_pylist()]
        found, lengths = table.look_up(words)
        sums = np.zeros((len(words), bits + 1))
        ends = np.cumsum(lengths)
        for i in np.flatnonzero(lengths):
            sums[i] = table.rows[found[ends[i] - lengths[i] : ends[i]]].sum(axis=0, dtype=np.float64)
        best, score, ambiguous = model.decode(sums[:, :bits] / np.maximum(1, sums[:, bits:]) + model.intercept)
        names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(ambiguous | ~known)],
            ["doc_id", "lang_pred", "score", "ambiguous"],
        )


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language of each row of ``docs`` (``doc_id``, ``text``), from its whole text.

    ``score`` is the share of the best codeword in the odds; ``ambiguous`` tells that the
    second one comes within the model's margin. A NULL text and one without a letter give
    ``und`` with score 0, and so does every text where there was nothing to learn from.
    """
    rows = docs.select("doc_id", "text")
    if model is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    ship_package(docs.sparkSession)
    return rows.mapInArrow(functools.partial(_identify, model=model), "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a quarter of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
