"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its letter trigrams and 4-grams,
which are hashed to a fixed number of rows, and a linear softmax over it gives
a probability per language.  Embeddings and weights are learned together by
stochastic gradient descent in numpy, on a bounded sample of labelled texts.
Part of the sample is held back to calibrate: a temperature makes scores match
the share of right answers, and a cut-off marks answers to distrust.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tidemark.session import ship_package

BUCKETS, SIZE = 1 << 15, 16
UNDETERMINED = "und"
#: Texts to learn a language from, however many languages there are.
LEAST_TEXTS = 10
PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("confident", BooleanType())])

_LETTERS = np.array([chr(i).isalpha() for i in range(0x110000)])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def subwords(text: str | None) -> np.ndarray:
    """The embedding rows of all trigrams and 4-grams of a text's words; empty if it has no letter.

    Case is ignored.  Everything but letters bounds a word, and grams may reach
    one place beyond a word on either side.
    """
    codes = np.frombuffer((" " + (text or "").lower() + "  ").encode("utf-32-le", "replace"), "<u4")
    letter = _LETTERS[codes]
    codes = np.where(letter, codes, 0)
    parts = codes * _FACTORS[:, None]
    three = parts[0, :-3] + parts[1, 1:-2] + parts[2, 2:-1]
    four = three + parts[3, 3:]
    middle = letter[1:-2]
    grams = np.concatenate([three[middle], four[middle & letter[2:-1]] ^ 0x5BD1E995])
    return ((grams * np.uint32(0x9E3779B1)) >> 17).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    votes: np.ndarray  # of each embedding row for each language
    bias: np.ndarray
    temperature: float = 1.0
    cutoff: float = 0.0

    def logits(self, text: str | None) -> np.ndarray | None:
        rows = subwords(text)
        if not len(rows):
            return None
        return np.bincount(rows, minlength=BUCKETS).astype(np.float32) @ self.votes / len(rows) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its probability, and whether that is above the calibrated cut-off."""
        logits = self.logits(text)
        if logits is None or not self.languages:
            return UNDETERMINED, 0.0, False
        chances = _softmax(logits[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.cutoff)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], *, epochs: int = 6, rate: float = 0.5, batch: int = 16, precision: float = 0.99, seed: int = 0) -> LanguageModel:
    """Learns from labelled texts; every fifth one calibrates.  Classes weigh alike, however many texts they have."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    rng = np.random.default_rng(seed)
    bags = []
    for text, language in zip(texts, languages):
        rows, counts = np.unique(subwords(text), return_counts=True)
        if len(rows):
            bags.append((rows, (counts / counts.sum()).astype(np.float32), names.index(language)))
    bags = [bags[i] for i in rng.permutation(len(bags))]
    held = bags[::5] if len(bags) >= 10 else bags
    learned = [b for i, b in enumerate(bags) if i % 5] if len(bags) >= 10 else bags
    weight = 1 / np.maximum(np.bincount([b[2] for b in learned], minlength=len(names)), 1)
    weight /= weight.mean()
    embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (SIZE, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(learned))
        for at in range(0, len(order), batch):
            some = [learned[i] for i in order[at:at + batch]]
            rows, shares = np.concatenate([b[0] for b in some]), np.concatenate([b[1] for b in some])[:, None]
            starts = np.cumsum([0, *(len(b[0]) for b in some[:-1])])
            hidden = np.add.reduceat(embeddings[rows] * shares, starts)
            error = _softmax(hidden @ out + bias)
            error[np.arange(len(some)), [b[2] for b in some]] -= 1
            error *= np.minimum(weight[[b[2] for b in some]], 10)[:, None]
            back = np.repeat(error @ out.T, [len(b[0]) for b in some], axis=0)
            out -= (step / len(some) * hidden.T @ error).astype(np.float32)
            bias -= (step / len(some) * error.sum(axis=0)).astype(np.float32)
            # Shares are small, so embeddings take a step as long as their text has grams.
            np.subtract.at(embeddings, rows, (step * 20 * shares * back).astype(np.float32))
    model = LanguageModel(names, embeddings @ out, bias)
    return _calibrated(model, held, precision)


def _calibrated(model: LanguageModel, held: list, precision: float) -> LanguageModel:
    logits = np.array([(model.votes[rows] * shares[:, None]).sum(axis=0) + model.bias for rows, shares, _ in held]).reshape(-1, len(model.languages))
    truth = np.array([b[2] for b in held], int)
    if not len(truth):
        return model

    def loss(temperature: float) -> float:
        return float(-np.log(_softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean())

    model.temperature = min(np.geomspace(0.05, 20, 61).tolist(), key=loss)
    chances = _softmax(logits / model.temperature)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    right = (chances.argmax(axis=1) == truth)[order]
    good = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= precision)
    model.cutoff = float(chances.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", *, sample: int = 2000, seed: int = 0, **options) -> LanguageModel:
    """Fits a model on about ``sample`` different texts of a table, as many of each language as it has.

    Every language is learned, from ``LEAST_TEXTS`` texts at least if it has them,
    so the sample grows with the number of languages; that bounds what reaches the
    driver.  Rows without text or language are no examples; without any, the
    model finds no language.  The sample is the
    same for the same rows.
    """
    rows = labelled.where(F.col(text_column).isNotNull() & F.col(lang_column).isNotNull()).select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()
    if not counts:
        return fit([], [], seed=seed, **options)
    each = max(sample // len(counts), LEAST_TEXTS)
    # Twice as many and some more pass at first, so that enough are left to take the first ones in hash order.
    shares = labelled.sparkSession.createDataFrame([(r["lang"], (2 * each + 20) / max(r["texts"], 1)) for r in counts], "lang string, share double")
    chance = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / (1 << 30)
    some = rows.withColumn("chance", chance).join(F.broadcast(shares), "lang").where("chance < share").dropDuplicates(["lang", "text"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "text"))
    chosen = some.withColumn("place", place).where(F.col("place") <= each).select("text", "lang").collect()
    chosen = sorted((r["text"], r["lang"]) for r in chosen)  # in an order of their own, so that the model repeats
    return fit([t for t, _ in chosen], [language for _, language in chosen], seed=seed, **options)


def predicted(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> Column:
    """A struct of ``lang``, ``score`` and ``confident`` for a text column.

    ``lang`` is "und" with score 0 for a null text or one without a letter.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(PREDICTION)
    def predictions(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))], PREDICTION.names)

    return predictions(text_column)
