"""A toxicity classifier that mentions of people's groups do not sway.

A linear model over words and word beginnings learns from labelled texts.  Each
training text that names a group is also seen with the group swapped for
another; the model pays for every difference between the two scores.  So words
like "women" or "muslims" get no weight of their own, even where the labelled
toxic texts mention them more often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.text import let, word_array

#: Terms that are swapped for the next one in their line, and the last for the first.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
)
#: Labelled texts that the model is fitted on at most; it is fitted in one process.
TRAINING_TEXTS = 10_000
#: Hashed features, and those with the clearest link to the label that the model weighs.
FEATURES = 1 << 18
WEIGHED = 4_000
#: Characters of a word beginning, which catches unseen forms of a word.
STEM = 4
TOXIC_FROM = 0.7


def features(words: Column) -> Column:
    """Distinct hashed features of a word array: each word and its beginning."""
    one = F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(FEATURES)))
    stems = F.transform(words, lambda w: F.pmod(F.hash(F.substring(w, 1, STEM), F.lit(1)), F.lit(FEATURES)))
    return F.array_distinct(F.concat(one, stems))


def swapped(words: Column, terms=IDENTITY_TERMS) -> Column:
    """The words with each identity term replaced by the next of its line; null if there is none."""
    after = {a: b for line in terms for a, b in zip(line, line[1:] + line[:1], strict=True)}
    names = F.create_map(*[F.lit(x) for pair in after.items() for x in pair])
    return F.when(
        F.arrays_overlap(words, F.array(*map(F.lit, after))), F.transform(words, lambda w: F.coalesce(F.try_element_at(names, w), w))
    )


class _Rows:
    """Feature lists as a sparse matrix over the weighed features."""

    def __init__(self, lists: list[np.ndarray], place: np.ndarray):
        held = [x[x >= 0] for x in (place[np.asarray(v, np.int64)] for v in lists)]
        self.column = np.concatenate([*held, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(lists)), [len(x) for x in held])
        self.shape = (len(lists), int(place.max(initial=-1)) + 1)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.column], minlength=self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, weights=values[self.row], minlength=self.shape[1])


def fit(
    lists: list[np.ndarray], labels: np.ndarray, twins: list[np.ndarray | None], fairness: float = 1.0, shrink: float = 1e-4, steps: int = 400
) -> tuple[np.ndarray, float]:
    """(weights of all FEATURES, bias) by logistic regression.

    ``twins`` has the features of each text with its identity terms swapped, or
    None.  The loss adds ``fairness`` times the mean squared difference between
    the scores (before the logistic function) of texts and twins.  With labels
    of one kind only, every text gets the same score.
    """
    weights, share = np.zeros(FEATURES), (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return weights, bias
    seen = np.zeros((2, FEATURES))
    for own, label in zip(lists, labels, strict=True):
        seen[int(label), own] += 1
    # The z-score of the difference between a feature's shares in toxic and in other texts.
    n = np.array([[np.sum(labels == 0)], [np.sum(labels == 1)]])
    rate = seen.sum(axis=0) / n.sum()
    clear = np.abs(seen[1] / n[1] - seen[0] / n[0]) / np.sqrt(np.maximum(rate * (1 - rate), 1e-9) * (1 / n).sum())
    clear[seen.sum(axis=0) < 3] = 0
    chosen = np.argsort(-clear, kind="stable")[:WEIGHED]
    chosen = chosen[clear[chosen] > 3]
    if not len(chosen):
        return weights, bias
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    texts = _Rows(lists, place)
    named = [i for i, x in enumerate(twins) if x is not None]
    before, after = _Rows([lists[i] for i in named], place), _Rows([twins[i] for i in named], place)

    w, mean, spread = np.zeros(len(chosen)), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-(texts.times(w) + bias))) - labels
        slope = texts.back(off) / len(labels) + shrink * w
        if named:
            gap = before.times(w) - after.times(w)
            slope += 2 * fairness * (before.back(gap) - after.back(gap)) / len(named)
        slope = np.append(slope, off.mean())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[chosen] = w
    return weights, float(bias)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, terms=IDENTITY_TERMS, fairness: float = 1.0) -> tuple[np.ndarray, float]:
    """Fit the model on ``most`` labelled documents at most, picked by a hash of doc_id.

    ``labels`` has doc_id and ``toxic`` (0 or 1).  Left out are rows without an
    identifier, a label or a document, and identifiers with both labels.  Of
    several documents with one identifier each counts, within ``most``.
    """
    toxic = F.col("toxic").cast("int")
    picked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.min(toxic).alias("toxic"), F.max(toxic).alias("highest"))
    picked = picked.where("toxic = highest").drop("highest").join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    words = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "toxic", word_array(F.col("text")).alias("words"), F.xxhash64("doc_id", "text").alias("turn")
    )
    seen = words.select("turn", "toxic", features(F.col("words")).alias("own"), features(swapped(F.col("words"), terms)).alias("twin"))
    rows = seen.orderBy("turn").limit(most).toArrow()
    lists, twins = (
        [None if x is None else np.asarray(x, np.int64) for x in (v.values.to_numpy() if v.is_valid else None for v in rows[name])]
        for name in ("own", "twin")
    )
    return fit(lists, rows["toxic"].to_numpy().astype(float), twins, fairness)


def _scores(lists: pd.Series, model: tuple[np.ndarray, float]) -> np.ndarray:
    """Scores of feature lists."""
    weights, bias = model
    flat = np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int64)
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    total = np.bincount(np.repeat(np.arange(len(lists)), lengths), weights=weights[flat], minlength=len(lists))
    return 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))


def toxicity_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Score from 0 to 1 of a whole text; a text without words gets the base rate."""
    light = model[0].astype(np.float32), model[1]

    @F.pandas_udf("double")
    def score(lists: pd.Series) -> pd.Series:
        return pd.Series(_scores(lists, light))

    return score(let(word_array(text), features))


def score_and_swap(text: Column, model: tuple[np.ndarray, float], terms=IDENTITY_TERMS) -> Column:
    """(score, swap_effect) of a whole text.

    ``swap_effect`` is the score with the identity terms swapped, less the
    score as it is: 0 for texts that name no group.
    """
    light = model[0].astype(np.float32), model[1]

    @F.pandas_udf("score double, swap_effect double")
    def both(seen: pd.DataFrame) -> pd.DataFrame:
        score, effect = _scores(seen["own"], light), np.zeros(len(seen))
        named = seen["twin"].notna().to_numpy()
        effect[named] = _scores(seen["twin"][named], light) - score[named]
        return pd.DataFrame({"score": score, "swap_effect": effect})

    def seen(words: Column) -> Column:
        twin = let(swapped(words, terms), lambda other: F.when(other.isNotNull(), features(other)))
        return F.struct(features(words).alias("own"), twin.alias("twin"))

    return both(let(word_array(text), seen))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = TOXIC_FROM) -> DataFrame:
    """The documents, all columns, that score below ``limit``."""
    score = toxicity_score(F.col("text"), train(docs, labels))
    return docs.select(F.struct("*").alias("row"), score.alias("score")).where(F.col("score") < limit).select("row.*")


def scored_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a third of the labels, picked by a checksum of doc_id, is held out of training.

    ``swap_effect`` says how far the score moves when the groups that a text
    names are swapped for others.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_and_swap(F.col("text"), model).alias("found"))
    predicted = (F.col("found.score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", "held_out", "found.score", predicted.alias("predicted"), "found.swap_effect")
