"""Text quality by Bradley-Terry ranking.

Each text gets a few surface measures. From pairs of a good and a bad text, in which every labelled text takes part, logistic
loss on the difference of their measures gives weights whose weighted sum ranks texts:
the model states the odds that one text is preferred to another. The cut between kept
and rejected texts is the score quantile that equals the share of bad labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add, eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.labelled import fold
from eventweave.llm.words import stored, utf8
from eventweave.session import table_path

CUT_SCORE = 0.3
MEASURES = 12
# A group of texts to pair has about so many of the rarer label, and of the commoner one so many at most.
GROUP_RARE = 500
GROUP_TEXTS = 20_000
PARTNERS = 16  # texts of the other label that each text is paired with
CUT_ACCURACY = 100_000  # the cut's rank is off by one in so many texts at most
HELD_OUT = (5, 0)  # number of folds and the fold that training leaves out

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACES = b" \t\r\n\x0b\x0c"
_SYMBOLS = bytes(byte for byte in range(33, 127) if not chr(byte).isalnum() and chr(byte) not in ".,;:'\"?-()")
_COUNTED = (_UPPER, _DIGITS, _SYMBOLS, b".,;:'\"?-()")


def measures(text: str | None) -> list[float]:
    """Surface measures of one text; a text without words has zeros throughout."""
    raw = utf8(text)
    words = raw.split()
    count = len(words)
    if not count:
        return [0.0] * MEASURES
    solid = len(raw.translate(None, _SPACES))
    lines = raw.count(b"\n") + 1
    distinct = len(set(words))
    shares = [(len(raw) - len(raw.translate(None, kind))) / solid for kind in _COUNTED]
    return [
        1.0,
        *shares,
        min(1.0, shares[0] * 5),
        min(1.0, shares[2] * 20),
        distinct / count,
        math.log(distinct) / math.log(count + 1),
        sum(map(eq, words, words[1:])) / count,
        min(solid / count, 30.0) / 10,
        math.log(count / lines + 1),
    ]


class PreferenceRanker:
    """Weights over standardised measures, and the score at which texts are accepted."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, cut: float):
        self.mean, self.scale, self.weights, self.cut = mean, scale, weights, cut

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the accepted ones are those of at least ``CUT_SCORE``."""
        logit = ((rows - self.mean) / self.scale) @ self.weights - self.cut + math.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def _dealt(known: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Labelled measures in groups: one row each, ``good`` and ``bad`` with the measures of its texts laid end to end.

    Each text of the commoner label is in one group. Those of the rarer one are repeated where
    a group would have too many of the others for each, so that every group has both and none grows with the table.
    """
    rare = min(counts, key=counts.get)
    own = max(1, counts[rare] // GROUP_RARE)
    copies = 1 + counts[1 - rare] // (own * GROUP_TEXTS)
    number = F.pmod(F.xxhash64("doc_id"), F.lit(own * copies))
    groups = F.when(F.col("quality") == rare, F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda copy: F.pmod(number, F.lit(own)) + copy * own)).otherwise(F.array(number))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        kinds = [rows.measures[rows.quality == kind] for kind in (1, 0)]
        return pd.DataFrame({name: [np.concatenate([*kind, np.zeros(0)])] for name, kind in zip(("good", "bad"), kinds)})

    return known.withColumn("group", F.explode(groups)).groupBy("group").applyInPandas(pack, "good array<double>, bad array<double>")


def _newton_sums(groups: DataFrame, scale: np.ndarray, weights: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of pairs, and the sums of the loss's gradient and curvature over them."""
    width = len(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            for good, bad in zip(batch.good, batch.bad):
                good, bad = (np.asarray(kind, float).reshape(-1, width) / scale for kind in (good, bad))
                if not len(good) or not len(bad):
                    continue
                place = np.arange(max(len(good), len(bad)))
                for turn in range(PARTNERS):  # each time, every text meets another partner
                    few = (place + turn * (1 + min(len(good), len(bad)) // PARTNERS)) % min(len(good), len(bad))
                    difference = good[place] - bad[few] if len(good) >= len(bad) else good[few] - bad[place]
                    chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
                    curvature = (difference * (chance * (1 - chance))[:, None]).T @ difference
                    total += np.concatenate([[len(place)], difference.T @ (chance - 1), curvature.ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    sums = groups.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(map(tuple, sums))])
    return int(total[0]), total[1 : 1 + width], total[1 + width :].reshape(width, width)


def train_ranker(documents: DataFrame, labels: DataFrame) -> PreferenceRanker:
    """Ranker from all labelled texts (``labels``: doc_id, quality 0 or 1); without both labels every text gets the same score.

    The fold named by ``HELD_OUT`` never takes part. Weights come from pairs of a good and a bad
    text, in which every text takes part, by Newton's method on the penalised logistic loss.
    """
    folds, left_out = HELD_OUT
    learned = fold("doc_id", folds) != left_out
    known = labels.where(F.col("quality").isin(0, 1)).where(learned).select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = stored(documents.where(learned).select("doc_id", _measured("text").alias("measures")).join(known, "doc_id"), "quality_measures")
    facts = [F.array(*(how(F.col("measures")[place]) for place in range(MEASURES))) for how in (F.avg, F.stddev_pop)]
    mean, scale = known.agg(*facts).first()
    counts = {0: 0, 1: 0, **dict(known.groupBy("quality").count().collect())}
    if not all(counts.values()):
        return PreferenceRanker(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES), 0.0)
    mean, scale = np.array(mean), np.array(scale) + 1e-3
    groups = stored(_dealt(known, counts), "quality_groups")
    weights = np.zeros(MEASURES)
    for _ in range(30):
        pairs, gradient, curvature = _newton_sums(groups, scale, weights)
        step = np.linalg.solve(curvature / pairs + 1e-3 * np.eye(MEASURES), gradient / pairs + 1e-3 * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    # The cut lies halfway between the scores around the share of bad texts.
    score = reduce(add, ((F.col("measures")[place] - float(mean[place])) / float(scale[place]) * float(weights[place]) for place in range(MEASURES)))
    total = sum(counts.values())
    around = known.agg(F.percentile_approx(score, [(counts[0] - 0.5) / total, (counts[0] + 0.5) / total], CUT_ACCURACY)).first()[0]
    return PreferenceRanker(mean, scale, weights, sum(around) / 2)


def _measured(column: str) -> Column:
    """The measures of a text, taken where the text is, so that only twelve numbers of each travel."""
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(measures(text), float) for text in texts])

    return run(column)


def quality_score(ranker: PreferenceRanker) -> Column:
    """Score of the column ``text``; NULL and word-less texts are scored like any other.

    Every row is scored by its own text alone, read whole at any length, whatever its id and other columns.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranker.score(np.array([measures(text) for text in texts]).reshape(-1, MEASURES)))

    return score("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, marking those that training left out."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    ranker = train_ranker(documents, spark.read.parquet(table_path(folder, "labels")))
    folds, left_out = HELD_OUT
    return documents.select("doc_id", (fold("doc_id", folds) == left_out).alias("held_out"), quality_score(ranker).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT_SCORE).cast("int")
    )


def drop_low_quality(documents: DataFrame, ranker: PreferenceRanker) -> DataFrame:
    """Documents that the ranker accepts, with all their columns."""
    return documents.where(quality_score(ranker) >= CUT_SCORE)
