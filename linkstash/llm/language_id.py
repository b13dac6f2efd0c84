"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted bigrams and trigrams of letters,
trained with follow-the-regularised-leader and an elastic net, then calibrated with one
temperature. Document frequencies come from all labelled texts, the weights from a bounded
sample of them (``sample_rows``), and whole texts are used everywhere.

The regression always names one of its languages. Whether a text is in any of them at all shows
by how rare its n-grams are: on average little rarer than in labelled texts of that language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkstash.llm.texts import strings
from linkstash.session import ship_package

HASH_BITS = 18
FEATURES = 1 << HASH_BITS
#: The n-gram shares of a text add up to this, so that long and short texts weigh the same.
TEXT_WEIGHT = 20.0
UNKNOWN = "und"
SAMPLE_ROWS = 6000
#: N-grams whose weights are added up at once, so that long texts need little memory.
GRAMS_AT_ONCE = 1 << 16
#: A text may be this many times further from its language's usual rarity than nearly all
#: (``USUAL_SHARE``) of the labelled ones, and a short one further by the slack over the root of its length.
RARITY_MARGIN, USUAL_SHARE, SHORT_TEXT_SLACK = 2.0, 0.995, 4.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    lower = ((c, chr(c).lower()) for c in range(0x110000) if chr(c).isalpha())
    table = np.full(0x110000, 32, np.uint32)
    for code, letter in lower:
        table[code] = ord(letter[0])
    return table


def ngrams(text: str) -> np.ndarray:
    """Hashed bigrams and trigrams of the words of a text; none if it has no letter."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    letters = np.concatenate([[32], letters, [32]]).astype(np.uint32)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
    if len(letters) < 3:
        return np.empty(0, np.int64)
    pairs = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + letters[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(32 - HASH_BITS)


@dataclass
class Model:
    """``weights[f]`` are the contributions of n-gram ``f`` to each language's logit, with its
    inverse document frequency ``rarity[f]`` and the temperature worked in. ``rarest`` is the mean
    rarity up to which a long text may be in each language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    rarity: np.ndarray | None = None
    rarest: np.ndarray | None = None

    def predict(self, text: str, reject: bool = False) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters.

        With ``reject``, also for a text whose n-grams are too rare for that language.
        """
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        total = sum(self.weights[grams[i:i + GRAMS_AT_ONCE]].sum(axis=0, dtype=np.float64)
                    for i in range(0, len(grams), GRAMS_AT_ONCE))
        logits = total * (TEXT_WEIGHT / len(grams)) + self.bias
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        # The mean over few n-grams varies more.
        if reject and self.rarity[grams].mean() > self.rarest[best] + SHORT_TEXT_SLACK / len(grams) ** 0.5:
            return UNKNOWN, 0.0
        return self.languages[best], float(odds.max() / odds.sum())


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(FEATURES, np.int64), np.zeros(FEATURES, bool)
        for batch in batches:
            for text in strings(batch.column(0)):
                grams = ngrams(text)
                seen[grams] = True
                total += seen
                seen[grams] = False
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["feature", "n"])

    counts = labelled.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n"))
    frequencies = np.zeros(FEATURES, np.int64)
    for feature, n in counts.toLocalIterator():  # at most one row per feature
        frequencies[feature] = n
    return frequencies


def _sample(labelled: DataFrame, texts: dict[str, int], rows: int) -> DataFrame:
    """About ``rows`` distinct texts, as many of each language where there are enough, chosen by
    their hash ``draw``. ``texts`` counts the distinct texts of each language."""
    each = max(1, rows // len(texts))
    # More than twice the share that is needed passes first, so that few texts are ranked.
    share = F.create_map(*[F.lit(x) for k, n in texts.items() for x in (k, min(1.0, (2.0 * each + 20) / n))])
    some = labelled.filter(F.pmod("draw", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    distinct = some.groupBy("lang", "draw").agg(F.first("text").alias("text"))
    ranked = distinct.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    return ranked.filter(F.col("place") <= each).select("lang", "text", "draw")


def _vectors(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.unique(ngrams(t), return_counts=True) for t in strings(batch.column("text"))]
            yield pa.record_batch(
                [batch.column("lang"), batch.column("draw"),
                 *(pa.array([p[i].astype(np.int32) for p in pairs], pa.list_(pa.int32())) for i in (0, 1))],
                ["lang", "draw", "features", "counts"])

    rows = sample.mapInArrow(count, "lang string, draw long, features array<int>, counts array<int>").toArrow()
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
    return [(lang.as_py(), f.values.to_numpy(), c.values.to_numpy()) for lang, f, c in
            zip(*(rows.column(n) for n in ("lang", "features", "counts"))) if len(f)]


def train_ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], features: int, classes: int, passes: int = 3,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights ``(features, classes)`` from rows ``(class, feature numbers, values)``.

    Every row moves the weights of its own features only. ``l1`` keeps weights at zero whose
    summed gradient stays small; ``l2`` shrinks the others.
    """
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(at):
        active = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, active / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for _ in range(passes):
        for label, at, values in rows:
            w = weights(at)
            logits = values @ w
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            gradient = values[:, None] * error
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(slice(None))


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    def loss(t: float) -> float:
        scaled = logits / t
        peak = scaled.max(axis=1, keepdims=True)
        total = np.log(np.exp(scaled - peak).sum(axis=1)) + peak[:, 0]
        return float((total - scaled[np.arange(len(labels)), labels]).mean())

    return min(np.geomspace(0.1, 10, 81).tolist(), key=loss) if len(labels) else 1.0


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from ``(text, lang)``; rows without a language or without letters teach nothing.

    Document frequencies cover all rows. The weights are fitted on about ``sample_rows`` distinct
    texts; every fifth one of a language sets the temperature instead. Without any labelled row the model
    knows no language.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "text", "lang", F.xxhash64("text", F.lit("sample")).alias("draw"))
    copies = labelled.groupBy("lang", "draw").agg(F.count("*").alias("copies"))
    sizes = copies.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("copies")).collect()
    rows = _vectors(_sample(labelled, {r.lang: r.texts for r in sizes}, sample_rows)) if sizes else []
    languages = sorted({r[0] for r in rows})
    if not languages:
        return Model([], np.zeros((1, 0), np.float32), np.zeros(0))
    inverse = np.log((1 + sum(r.copies for r in sizes)) / (1 + _document_frequencies(labelled))) + 1
    place = {name: i for i, name in enumerate(languages)}
    vectors = [(place[name], np.append(f, FEATURES), np.append(c * (TEXT_WEIGHT / c.sum()) * inverse[f], 1.0))
               for name, f, c in rows]
    means = [np.array([c @ inverse[f] / c.sum() for lang, f, c in rows if lang == name]) for name in languages]
    usual = np.array([np.median(m) for m in means])
    spread = np.quantile(np.concatenate([m - u for m, u in zip(means, usual)]), USUAL_SHARE)
    seen, taught, held = Counter(), [], []
    for vector in vectors:
        seen[vector[0]] += 1
        (taught if seen[vector[0]] % 5 else held).append(vector)
    weights = train_ftrl(taught, FEATURES + 1, len(languages))
    heat = temperature(np.array([v @ weights[f] for _, f, v in held]), np.array([c for c, _, _ in held]))
    return Model(languages, (weights[:-1] * inverse[:, None] / heat).astype(np.float32), weights[-1] / heat,
                 inverse.astype(np.float32), usual + RARITY_MARGIN * spread)


def language_of(spark: SparkSession, text: Column, model: Model, reject: bool = False) -> Column:
    """A struct ``(lang, score)`` for each text of the column, whole; null texts are ``und``.

    A long text takes memory in proportion to its length, however many languages there are.

    With ``reject``, so are texts in a language that the model doesn't know.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [shared.value.predict(t, reject) for t in strings(column)]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang string, score double>")(text)
