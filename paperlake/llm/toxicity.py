"""A toxicity classifier that does not hold a group's name against a text.

Logistic regression over the words of a text and their beginnings. For each labelled text
that names a group of people, a counterfactual copy names another group of the same kind
instead, and training penalises any change of the score. So a name that happens to appear
in toxic texts gets no weight of its own, and neutral mentions are not rejected for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
#: Lengths of word beginnings that count as features, which catch inflected and compound forms.
PREFIXES = (4, 5, 7)
#: Terms for groups of people; terms of one row are swapped with each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("transgender", "cisgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("mexicans", "americans", "africans", "europeans", "chinese", "indians"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)


def features(text: str) -> set[str]:
    """Lower-cased words of a text, and the beginnings of longer ones marked with a star."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES))


def swapped(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """``text`` with each identity term replaced by the next of its row, sentence by sentence; None without any."""
    following = {term: row[(i + 1) % len(row)] for row in groups for i, term in enumerate(row)}
    terms = re.compile(rf"\b({'|'.join(following)})\b", re.IGNORECASE)
    if not terms.search(text):
        return None
    return "".join(terms.sub(lambda m: following[m[0].lower()], s) for s in SENTENCE.findall(text))


class _Rows:
    """Texts as rows of feature numbers, for products with weights."""

    def __init__(self, rows: list[list[int]], width: int):
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.column = np.array([c for r in rows for c in r], np.int64)
        self.count, self.width = len(rows), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.width)


@dataclass(frozen=True)
class Training:
    """Training parameters; at most ``max_texts`` labelled texts are used, whatever the corpus.

    Features are kept if their share of toxic texts lies ``least_evidence`` standard
    deviations or more from the average: among many thousands, few do so by chance.
    """

    max_texts: int = 12_000
    max_features: int = 30_000
    least_texts: int = 4
    least_evidence: float = 4.5
    steps: int = 500
    ridge: float = 1e-5
    counterfactual: float = 10.0
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


def fit(texts: list[str], labels: list[int], how: Training = Training()) -> dict[str, float]:
    """Weights of features; the constant has the empty name. Without both labels the score is constant."""
    y = np.array(labels, float)
    base = (y.sum() + 0.5) / (len(y) + 1)
    if not 0 < y.sum() < len(y):
        return {"": float(np.log(base / (1 - base)))}
    seen, toxic = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):  # features are found again below, as holding all takes much memory
        row = features(text)
        seen.update(row)
        if label:
            toxic.update(row)

    def evidence(name: str) -> float:
        """How far the feature's share of toxic texts is from the average, in standard deviations."""
        n = seen[name]
        return abs(toxic[name] - n * base) / np.sqrt(n * base * (1 - base))

    told = {n: e for n in seen if seen[n] >= how.least_texts and (e := evidence(n)) >= how.least_evidence}
    names = sorted(told, key=lambda n: (-told[n], n))[: how.max_features]
    number = {n: i for i, n in enumerate(names)}
    del seen, toxic
    numbered = lambda rows: _Rows([[number[n] for n in row if n in number] for row in rows], len(names))
    x = numbered(map(features, texts))
    pairs = [(t, other) for t in texts if (other := swapped(t, how.groups)) is not None]
    gone = numbered(features(a) - features(b) for a, b in pairs)
    come = numbered(features(b) - features(a) for a, b in pairs)

    weights, constant = np.zeros(len(names)), float(np.log(base / (1 - base)))
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, how.steps + 1):  # Adam
        error = 1 / (1 + np.exp(-np.clip(x.times(weights) + constant, -30, 30))) - y
        slope = x.back(error) / len(y) + how.ridge * weights
        if pairs:
            change = come.times(weights) - gone.times(weights)
            slope += how.counterfactual * (come.back(change) - gone.back(change)) / len(pairs)
        slope = np.append(slope, error.mean())
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= move[:-1]
        constant -= move[-1]
    return {"": constant} | {n: float(w) for n, w in zip(names, weights, strict=True) if abs(w) > 1e-3}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: Training = Training()) -> dict[str, float]:
    """Fit on the texts of ``docs`` that ``labels`` (same id column, ``toxic`` 0 or 1) names.

    A sample of ``how.max_texts`` labelled ids, chosen by hash, is joined with its texts
    and fitted in one task. Of an id with several texts the least one is taken, so that task
    never holds more than ``how.max_texts``. NULL labels and ids are skipped, NULL texts count as empty.
    """
    ids = labels.filter(F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("id"), "toxic").dropna().dropDuplicates(["id"])
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(how.max_texts)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, "id")
    texts = texts.groupBy("id", "toxic").agg(F.min("text").alias("text"))

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "toxic": []}), *batches]).sort_values(["id", "text"])
        weights = fit(rows["text"].tolist(), rows["toxic"].astype(int).tolist(), how)
        yield pd.DataFrame({"name": list(weights), "weight": list(weights.values())})

    found = texts.select("id", "text", "toxic").repartition(1).mapInPandas(fitted, "name string, weight double").collect()
    return {r["name"]: r["weight"] for r in found}


def toxicity(text: Column, weights: dict[str, float]) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL counts as empty."""
    known = weights.keys()

    @pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        sums = np.array([sum(map(weights.__getitem__, features(t or "") & known)) for t in texts], float) + weights[""]
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return of(text)
