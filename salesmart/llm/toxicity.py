"""Toxic documents by a chain of linear classifiers.

The categories are predicted one after another, and each model sees the
probabilities of the categories before it. For training, those probabilities
come from models that did not see the document (out-of-fold), so a later model
learns how reliable they really are. A model weighs the few hundred words that
tell its category apart best; training fits in the driver because the sample
of labelled documents has a stated bound, while scoring runs in the tasks over
all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored
from salesmart.llm.text import in_small_batches, text_slices, whole

TRAINING_ROWS = 20_000
VOCABULARY = 300
LEAST_DOCS = 5
FOLDS = 3
RIDGE = 0.2
BEGINNINGS = (5, 7)
BLOCK_ROWS = 2000

_RUNS = re.compile(r"[^\W_]+|(?:[^\w\s]|_)+")


def terms(text: str) -> set[str]:
    """Distinct lower-case words, beginnings of long words, and runs of other signs.

    The beginnings let inflected and compound forms of a word count together.
    """
    found = set(_RUNS.findall(text.lower()))
    starts = {word[:n] + "-" for n in BEGINNINGS for word in found if len(word) > n}
    return found | starts


def _terms_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            yield rows.drop(columns="text").assign(terms=[list(terms(text)) for text in rows["text"]])


def telling_words(train: DataFrame, categories: Sequence[str], folds: int = FOLDS,
                  size: int = VOCABULARY) -> dict[tuple[str, int | None], list[str]]:
    """The ``size`` words whose presence depends most on a category (chi-squared).

    The words are listed for each category over all rows (fold None) and over
    the rows outside each fold. Without both classes there are none.
    """
    sums = [column for c in categories for f in (None, *range(folds)) for column in (
        F.count(_outside(c, f)).alias(f"n_{c}_{f}"),
        F.coalesce(F.sum(_outside(c, f)), F.lit(0)).alias(f"a_{c}_{f}"))]
    totals = train.agg(*sums).first()
    counted = stored(train.select(F.explode("terms").alias("word"), "fold", *categories)
                     .groupBy("word").agg(*sums), "toxicity-words")
    telling = {}
    for c in categories:
        # Nothing comes after the last category, so no fold needs its probabilities.
        for f in (None, *range(folds if c != categories[-1] else 0)):
            total, positive = totals[f"n_{c}_{f}"], totals[f"a_{c}_{f}"]
            n, a = F.col(f"n_{c}_{f}").cast("double"), F.col(f"a_{c}_{f}").cast("double")
            skewed = (a * (total - positive) - (n - a) * positive) ** 2 / (n * (total - n + 0.5))
            best = counted.where(n >= LEAST_DOCS).orderBy(skewed.desc(), "word").limit(size)
            telling[c, f] = [r.word for r in best.collect()] if 0 < positive < total else []
    return telling


def _outside(category: str, fold: int | None) -> Column:
    return F.col(category) if fold is None else F.when(F.col("fold") != fold, F.col(category))


def _logistic(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, rows: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights of the columns of ``x`` and then the intercept, by Newton's method.

    Only the given ``rows`` count. They are read block by block, so fitting
    needs little memory beside ``x``.
    """
    penalty = np.append(np.full(x.shape[1], ridge), 1e-6)
    w = np.zeros(len(penalty))
    blocks = np.array_split(rows, len(rows) // BLOCK_ROWS + 1)
    for _ in range(15):
        gradient, hessian = penalty * w, np.diag(penalty + 1e-9)
        for block in blocks:
            part = np.column_stack([x[block], np.ones(len(block))])
            p = _logistic(part @ w)
            gradient += part.T @ (p - y[block])
            hessian += (part * (p * (1 - p))[:, None]).T @ part
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class LinearModel:
    """Weights of words, of the earlier categories' probabilities, and the intercept."""

    words: dict[str, float]
    earlier: dict[str, float]
    intercept: float


def chain_probabilities(models: dict[str, LinearModel], texts: pd.Series) -> pd.DataFrame:
    """Probability of each category for each text, in the order of the chain."""
    held = [terms(text) for text in texts]
    found = pd.DataFrame(index=texts.index)
    for category, model in models.items():
        weights, known = model.words, model.words.keys()
        score = np.array([sum(weights[w] for w in sorted(known & own)) for own in held], dtype=float)
        for name, weight in model.earlier.items():
            score += weight * found[name].to_numpy()
        found[category] = _logistic(score + model.intercept)
    return found


def fit_chain(labelled: DataFrame, categories: Sequence[str], folds: int = FOLDS
              ) -> dict[str, LinearModel]:
    """Train one model for each category, in order.

    ``labelled`` holds doc_id, text and a 0/1 column for each category (null:
    not labelled) and is collected as word indices, so it must be bounded. A
    category without both classes gets a model that always says 0.
    """
    kinds = ", ".join(f"{c} long" for c in categories)
    texts = in_small_batches(labelled).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.col(c).cast("long").alias(c) for c in categories], whole("text").alias("text"))
    found = texts.mapInPandas(_terms_of, f"doc_id long, {kinds}, terms array<string>")
    fold = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(folds)).alias("fold")
    train = stored(found.select("*", fold), "toxicity-train")
    telling = telling_words(train, categories, folds)
    index = {w: i for i, w in enumerate(sorted(set().union(*telling.values())))}

    @F.pandas_udf("binary")
    def presence_bits(own: pd.Series) -> pd.Series:
        def packed(found: np.ndarray) -> bytes:
            bits = np.zeros(len(index), dtype=np.uint8)
            bits[[index[w] for w in found if w in index]] = 1
            return np.packbits(bits).tobytes()
        return own.map(packed)

    rows = (train.select("doc_id", "fold", *categories, presence_bits("terms").alias("held")).toPandas()
            .sort_values("doc_id", ignore_index=True))
    bits = np.frombuffer(b"".join(rows.pop("held")), dtype=np.uint8)
    presence = np.unpackbits(bits.reshape(len(rows), (len(index) + 7) // 8), axis=1)
    fold = rows["fold"].to_numpy()
    earlier: dict[str, np.ndarray] = {}

    def inputs(words: list[str]) -> np.ndarray:
        x = np.empty((len(rows), len(words) + len(earlier)), dtype=np.float32)
        x[:, :len(words)] = presence[:, [index[w] for w in words]]
        for k, p in enumerate(earlier.values(), len(words)):
            x[:, k] = p
        return x

    models = {}
    for category in categories:
        words = telling[category, None]
        if not words:
            models[category] = LinearModel({}, {}, -30.0)
            continue
        y = rows[category].to_numpy(dtype=float, na_value=np.nan)
        known = ~np.isnan(y)
        w = fit_logistic(inputs(words), y, np.flatnonzero(known))
        models[category] = LinearModel(
            dict(zip(words, map(float, w))),
            dict(zip(earlier, map(float, w[len(words):-1]))), float(w[-1]))
        if category == categories[-1]:
            break
        # Both the words and their weights come from the other folds.
        unseen = np.zeros(len(rows))
        for f in range(folds):
            x = inputs(telling[category, f])
            w = fit_logistic(x, y, np.flatnonzero(known & (fold != f)))
            unseen[fold == f] = _logistic(x[fold == f] @ w[:-1] + w[-1])
        earlier[category] = unseen
    return models


def labelled_rows(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with labels for training: all, or a hash sample of about ``max_rows``."""
    share = min(1.0, max_rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = labels.where(drawn).select(
        "doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic"))
    # Its size is bounded by max_rows.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def with_toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.35) -> DataFrame:
    """``docs`` with ``p_junk``, ``p_toxic`` and ``toxic`` (p_toxic above ``threshold``).

    ``labelled`` holds doc_id, text and the 0/1 columns junk and toxic. A null
    text has no words. Repeated rows are each scored; without labelled rows
    nothing is toxic. Columns of these names in ``docs`` are replaced.
    """
    models = fit_chain(labelled, ["junk", "toxic"])

    @F.pandas_udf("junk double, toxic double")
    def probabilities(texts: pd.Series) -> pd.DataFrame:
        slices = text_slices(texts.to_frame("text"), "text")
        found = [chain_probabilities(models, part["text"]) for part in slices]
        return pd.concat(found) if found else chain_probabilities(models, texts)

    scored = docs.withColumn("_found", probabilities(whole("text")))
    return (scored.withColumn("p_junk", F.col("_found.junk")).withColumn("p_toxic", F.col("_found.toxic"))
            .drop("_found").withColumn("toxic", F.col("p_toxic") > threshold))
