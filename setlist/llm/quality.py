"""Document quality: kernel ridge scores from random Fourier features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.batches import from_texts, where_text
from setlist.llm.hashing import distinct, run_hashes, word_hashes

STATISTICS = (
    "log_words log_chars word_length long_words distinct_words top_word repeated_runs "
    "upper digits symbols marks stops breaks repeated_lines"
).split()
WAVES = 256  # random Fourier features
WIDTH = 0.35  # inverse width of the Gaussian kernel over standardised statistics
RIDGE = 1e-4  # penalty per labelled row
BINS = 4096  # score bins that the calibration sees
GOOD = 0.3  # score from which a text counts as good

_RNG = np.random.default_rng(11)
_TURN, _SHIFT = _RNG.normal(0, WIDTH, (len(STATISTICS), WAVES)), _RNG.uniform(0, 2 * np.pi, WAVES)
_KINDS = np.zeros(256, np.uint8)  # of UTF-8 bytes: 1 lower case, 2 upper case, 3 digit, 4 symbol, 5 sentence mark, 6 space
_KINDS[33:127] = 4
_KINDS[[33, 34, 39, 44, 45, 46, 58, 59, 63]] = 5
_KINDS[48:58], _KINDS[65:91], _KINDS[97:123], _KINDS[128:] = 3, 2, 1, 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 6


def statistics(text: bytes | None) -> tuple[list[float]]:
    """The figures named in STATISTICS for one whole text; all zero if it has no word."""
    text = text or b""
    words = word_hashes(text)
    n = len(words)
    if not n:
        return ([0.0] * len(STATISTICS),)
    kinds = np.zeros(7, np.int64)
    for start in range(0, len(text), 1 << 20):
        kinds += np.bincount(_KINDS[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - start), start)], minlength=7)
    chars = len(text) - kinds[6]
    ordered = np.sort(words)
    counts = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
    runs = run_hashes(words, 3)
    lines = text.split(b"\n")
    return (
        [
            np.log1p(n),
            np.log1p(chars),
            min(chars / n, 40.0),
            min(kinds[1:3].sum() / n, 40.0),
            len(counts) / n,
            counts.max() / n,
            1 - len(distinct(runs)) / len(runs),
            kinds[2] / chars,
            kinds[3] / chars,
            kinds[4] / chars,
            kinds[5] / chars,
            text.count(b".") / n,
            len(lines) / n,
            1 - len(set(lines)) / len(lines),
        ],
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of the whole text as an array."""
    return from_texts(docs, statistics, "x array<double>")


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration curve: ridge scores, rising
    share: np.ndarray  # and the share of good texts at each

    def waves(self, x: np.ndarray) -> np.ndarray:
        """Features whose inner products approximate a Gaussian kernel, after a constant."""
        scaled = np.clip((x - self.centre) / self.spread, -6, 6)
        return np.hstack([np.ones((len(x), 1)), np.cos(scaled @ _TURN + _SHIFT) * np.sqrt(2 / WAVES)])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.waves(x) @ self.weights, self.raw, self.share)


def _isotonic(values: np.ndarray, totals: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that fall until the means rise; returns each pool's mean value and mean outcome."""
    pools: list[list[float]] = []
    for v, t, w in zip(values, totals, weights, strict=True):
        pools.append([v * w, t, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def fit_quality_model(labelled: DataFrame) -> QualityModel:
    """Learn from ``x`` (see :func:`document_statistics`), ``doc_id`` and ``good`` (1 or 0; null rows are ignored).

    Every labelled row counts.  Each partition adds up its part of the normal
    equations; the sums, whose size depends only on WAVES, are added on the
    cluster and solved on the driver.  A fifth of the rows, by a hash of their
    id, only calibrates.  Without labels every score is 0.5.
    """
    rows = labelled.where("good is not null").select(
        "x", F.col("good").cast("double").alias("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("aside")
    )
    size = len(STATISTICS)
    means = rows.agg(*(F.avg(F.col("x")[i]) for i in range(size)), *(F.stddev_pop(F.col("x")[i]) for i in range(size))).first()
    start = QualityModel(np.zeros(size), np.ones(size), np.zeros(WAVES + 1), np.zeros(1), np.full(1, 0.5))
    if means[0] is None:
        return start
    spread = np.array(means[size:])
    scaled = QualityModel(np.array(means[:size]), np.where(spread > 1e-9, spread, 1.0), start.weights, start.raw, start.share)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((WAVES + 1, WAVES + 3))
        for batch in batches:
            if len(batch):
                z, y = scaled.waves(np.stack(batch["x"])), batch["good"].to_numpy()
                total += np.hstack([z.T @ z, (z.T @ y)[:, None], np.full((WAVES + 1, 1), len(y))])
        yield pd.DataFrame({"line": np.arange(WAVES + 1), "sums": list(total)})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": part["line"].iloc[:1], "sums": [np.sum(np.stack(part["sums"]), axis=0)]})

    shape = "line long, sums array<double>"
    summed = rows.where("not aside").select("x", "good").mapInPandas(equations, shape).groupBy("line").applyInPandas(add, shape)
    lines = sorted(summed.collect())
    if not lines or not lines[0].sums[-1]:
        return start
    system = np.array([r.sums for r in lines])
    penalty = RIDGE * system[0, -1] * np.eye(WAVES + 1)
    penalty[0, 0] = 0
    weights = np.linalg.lstsq(system[:, :-2] + penalty, system[:, -2], rcond=None)[0]
    fitted = QualityModel(scaled.centre, scaled.spread, weights, start.raw, start.share)

    def raw_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = fitted.waves(np.stack(batch["x"])) @ weights
                yield pd.DataFrame({"raw": raw, "good": batch["good"]})

    binned = (
        rows.where("aside").select("x", "good").mapInPandas(raw_scores, "raw double, good double")
        .groupBy(F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * (BINS / 3)).alias("bin"))
        .agg(F.avg("raw"), F.sum("good"), F.count("*")).orderBy("bin").collect()
    )
    if not binned:
        return QualityModel(fitted.centre, fitted.spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    raw, share = _isotonic(*(np.array([r[i] for r in binned], float) for i in (1, 2, 3)))
    return QualityModel(fitted.centre, fitted.spread, weights, raw, share)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``x`` by ``score``, the chance from 0 to 1 that a text is good; other columns stay."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"]) if len(batch) else np.zeros((0, len(STATISTICS)))
            yield batch.drop(columns="x").assign(score=model.score(x))

    kept = [(c, t) for c, t in measured.dtypes if c != "x"]
    return measured.mapInPandas(score, ", ".join([*(f"{c} {t}" for c, t in kept), "score double"]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from GOOD up) for every row of ``docs``, judged by its text alone.

    ``labels`` has ``doc_id`` and ``quality`` and may name documents that are
    not in ``docs``.  Null, empty and blank texts get the score of a text whose
    statistics are all zero.  Rows that repeat a ``doc_id`` are scored each.
    """
    measured = document_statistics(docs).checkpoint()
    model = fit_quality_model(measured.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id"))
    return score_quality(measured, model).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def drop_bad_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`quality_scores` predicts to be bad, in one pass that moves no text."""
    model = fit_quality_model(document_statistics(docs).join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id").checkpoint())

    def judge(text: bytes | None) -> bool:
        return bool(model.score(np.array(statistics(text)))[0] >= GOOD)

    return where_text(docs, judge)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every text of ``documents``; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scores = quality_scores(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
