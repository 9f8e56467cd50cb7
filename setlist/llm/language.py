"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned with follow-the-regularised-leader under an elastic-net
penalty, and a temperature then makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.batches import from_texts, texts, where_text
from setlist.llm.hashing import mix

UNKNOWN = "und"
BUCKETS = 1 << 14
LONGEST = 3  # characters in an n-gram
PER_LANGUAGE = 1500  # texts that the fit reads of each language, on average over hashes of ids
SURE = 0.5  # probability from which a language counts as known
PASSES, RATE, SMOOTH, L1, L2 = 3, 0.5, 1.0, 2e-3, 1e-3


def _folding() -> np.ndarray:
    """For each character its lower-case letter, or a space for what is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for code in range(0x20000):
        if (c := chr(code)).isalpha():
            out[code] = ord(c.lower()[0])
    out[0x20000:0x32000] = np.arange(0x20000, 0x32000)
    return out


_FOLD: list[np.ndarray] = []


def ngram_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a text and how often each occurs; none if the text has no letter."""
    if not _FOLD:
        _FOLD.append(_folding())
    counts = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lettered = False
    for start in range(0, len(codes), 1 << 18):
        part = _FOLD[0][codes[start : start + (1 << 18) + LONGEST - 1]].astype(np.uint64)
        lettered |= bool((part != 32).any())
        run = np.zeros(len(part), np.uint64)
        for n in range(1, min(LONGEST, len(part)) + 1):
            run = (run[: len(part) - n + 1] << np.uint64(21)) | part[n - 1 :]
            counts += np.bincount((mix(run + np.uint64(n)) >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
    if not lettered:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # languages x BUCKETS, mostly zero
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[found]
        return x / max(np.sqrt((x * x).sum()), 1e-12)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.weights[:, found] @ self.vector(found, counts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=0))
    return e / e.sum(axis=0)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents and, per n-gram bucket, of those that hold it, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in chain.from_iterable(texts(batch)):
                held[ngram_counts(text)[0]] += 1
                held[BUCKETS] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(held)], ["bucket", "n"])

    each = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in each.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return int(out[-1]), out[:-1]


def _sample(docs: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """The n-grams of about ``per_language`` texts of each language, those whose ids have the smallest hashes.

    A language with more texts is read up to the hash below which that many are
    expected, so its texts need neither ranking nor a shuffle.
    """
    sizes = docs.groupBy("lang").count().collect()
    if not sizes:
        return []
    limits = ((lang, min(2**63 - 1, 2**64 * per_language // n - 2**63)) for lang, n in sizes)
    limit = F.create_map(*(F.lit(x) for pair in limits for x in pair))[F.col("lang")]

    def pack(text: bytes | None) -> tuple[bytes, bytes]:
        found, counts = ngram_counts(text)
        return found.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()

    rows = from_texts(docs.where(F.xxhash64("doc_id") <= limit), pack, "found binary, counts binary", ("doc_id", "lang")).collect()
    rows.sort(key=lambda r: (xxhash.xxh64_intdigest(str(r.doc_id)), r.found))
    return [(r.lang, np.frombuffer(r.found, np.int32), np.frombuffer(r.counts, np.int32)) for r in rows if r.found]


def fit_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a null ``lang`` or ``doc_id`` teach nothing.

    Inverse document frequencies come from every labelled text.  The weights
    are fitted on about ``per_language`` texts of each language, reduced to
    their n-gram buckets, so the driver's share is bounded by the number of
    languages.  Every fifth of these texts only sets the temperature.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and doc_id is not null")
    total, held = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + held)) + 1
    rows = _sample(labelled, per_language)
    languages = sorted({lang for lang, _, _ in rows})
    model = LanguageModel(languages, idf, np.zeros((len(languages), BUCKETS)))
    if len(languages) < 2:
        return model
    z, squares, weights = (np.zeros_like(model.weights) for _ in range(3))

    def leader(at: np.ndarray) -> np.ndarray:
        over = np.sign(z[:, at]) * L1 - z[:, at]
        return np.where(np.abs(z[:, at]) > L1, over / ((SMOOTH + np.sqrt(squares[:, at])) / RATE + L2), 0)

    for _ in range(PASSES):
        for k, (lang, found, counts) in enumerate(rows):
            if k % 5 == 4:
                continue
            x, w = model.vector(found, counts), leader(found)
            wrong = _softmax(w @ x)
            wrong[languages.index(lang)] -= 1
            gradient = wrong[:, None] * x
            before = squares[:, found]
            after = before + gradient**2
            z[:, found] += gradient - (np.sqrt(after) - np.sqrt(before)) / RATE * w
            squares[:, found] = after
    weights[:] = leader(np.arange(BUCKETS))
    apart = [(languages.index(lang), weights[:, f] @ model.vector(f, c)) for k, (lang, f, c) in enumerate(rows) if k % 5 == 4]
    temperature = 1.0
    if apart:
        truth, scores = np.array([t for t, _ in apart]), np.array([s for _, s in apart]).T
        choices = np.geomspace(0.05, 5, 60)
        loss = [-np.log(_softmax(scores / t)[truth, np.arange(len(truth))] + 1e-9).mean() for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
    return LanguageModel(languages, idf, weights, temperature)


def _predict(text: bytes | None, model: LanguageModel) -> tuple[str, float]:
    found, counts = ngram_counts(text)
    if not len(found) or not model.languages:
        return UNKNOWN, 0.0
    p = model.probabilities(found, counts)
    return model.languages[int(p.argmax())], float(p.max())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row, from the whole text alone.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if the model knows no language.  Ties go to the first language
    in alphabetical order.
    """
    return from_texts(docs, lambda text: _predict(text, model), "lang_pred string, score double")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts that have no letter or whose likeliest language has a probability below SURE.

    A model that knows no language judges nothing but the letters.
    """

    def is_known(text: bytes | None) -> bool:
        if not model.languages:
            return len(ngram_counts(text)[0]) > 0
        return _predict(text, model)[1] >= SURE

    return where_text(docs, is_known)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of ``documents``; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
