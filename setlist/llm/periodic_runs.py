"""Periodic runs of words: stretches in which a phrase repeats at once, several times over.

A run of period ``q`` holds a whole aligned block of ``B`` words together with
its copy ``q`` words later, where ``B`` is the power of two with ``B <= q < 2B``.
So for each scale ``B``, every block is slid over the window that follows it:
the sums of squared differences of all offsets are one convolution, computed
exactly with a number-theoretic transform, and an offset with sum zero is a
copy.  Each copy seeds a run, which is then extended word by word.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.batches import from_texts
from setlist.llm.hashing import mix, word_hashes

PRIME, ROOT = 998_244_353, 3  # PRIME - 1 is a multiple of 2**23; ROOT generates its residues
SMALLEST = 8  # words in the smallest blocks, which serve all periods below 16
MIN_WORDS, MIN_REPEATS = 24, 3
AT_ONCE = 1 << 18  # words in the windows that are transformed together

_P = np.uint64(PRIME)


@cache
def _twiddles(size: int, inverse: bool) -> list[np.ndarray]:
    """Powers of a root of unity for each halving step of a transform."""
    steps = []
    while size > 1:
        root = pow(ROOT, (PRIME - 1) // size, PRIME)
        root = pow(root, -1, PRIME) if inverse else root
        powers = np.ones(size // 2, np.uint64)
        for k in range(1, size // 2):
            powers[k] = int(powers[k - 1]) * root % PRIME
        steps.append(powers)
        size //= 2
    return steps


def _forward(x: np.ndarray) -> np.ndarray:
    """Transform of each row; the result is in bit-reversed order."""
    rows, size = x.shape
    for powers in _twiddles(size, False):
        half = len(powers)
        x = x.reshape(rows, -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1]
        x = np.stack([(a + b) % _P, (a + _P - b) * powers % _P], axis=2)
    return x.reshape(rows, size)


def _backward(x: np.ndarray) -> np.ndarray:
    """Inverse of :func:`_forward`, from bit-reversed order."""
    rows, size = x.shape
    for powers in reversed(_twiddles(size, True)):
        half = len(powers)
        x = x.reshape(rows, -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1] * powers % _P
        x = np.stack([(a + b) % _P, (a + _P - b) % _P], axis=2)
    return x.reshape(rows, size) * np.uint64(pow(size, -1, PRIME)) % _P


def squared_distances(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Row by row, the sum of squared differences modulo PRIME between a block and each place in its window.

    Both hold numbers below PRIME; the width of a window is a power of two.
    """
    width, size = blocks.shape[1], windows.shape[1]
    turned = np.zeros(windows.shape, np.uint64)
    turned[:, :width] = blocks[:, ::-1]
    products = _backward(_forward(turned) * _forward(windows) % _P)[:, width - 1 :]
    sums = np.cumsum(np.concatenate([np.zeros((len(windows), 1), np.uint64), windows * windows % _P], axis=1), axis=1)
    there = (sums[:, width:] - sums[:, : size - width + 1]) % _P
    own = (blocks * blocks % _P).sum(axis=1) % _P
    return (own[:, None] + there + (_P - products) * np.uint64(2)) % _P


def _next_same(words: np.ndarray) -> np.ndarray:
    """For each word the distance to its next occurrence, or a number beyond the text."""
    order = np.argsort(words, kind="stable")
    gap = np.full(len(words), 2 * len(words) + 2, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][same]] = np.diff(order)[same]
    return gap


def _copies(words: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Per scale ``B``: the starts of blocks and the distances, 1 to ``2B - 1``, at which they occur again."""
    n, out = len(words), []
    gaps = _next_same(words)
    codes = (mix(words) % (_P - np.uint64(1)) + np.uint64(1)).astype(np.uint64)
    codes = np.concatenate([codes, np.zeros(4 * n + 64, np.uint64)])  # 0 is no word
    width = SMALLEST
    while n >= max(least, MIN_REPEATS * width if width > SMALLEST else 0):
        nearest = 1 if width == SMALLEST else width
        size = 4 * width if width == SMALLEST else 2 * width
        # A block can occur again within the window only if each of its words does.
        starts = np.arange(0, n - width + 1, width)
        farthest = np.maximum.reduceat(gaps[: len(starts) * width], starts)
        starts = starts[farthest < 2 * width]
        for part in range(0, len(starts), rows := max(1, AT_ONCE // size)):
            at = starts[part : part + rows]
            blocks = codes[at[:, None] + np.arange(width)]
            windows = codes[at[:, None] + nearest + np.arange(size)]
            row, place = np.nonzero(squared_distances(blocks, windows) == 0)
            near = place + nearest < 2 * width
            if near.any():
                out.append((at[row[near]], place[near] + nearest, width))
        width *= 2
    return out


def _reach(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How many places from ``start`` on, in direction ``step``, hold the same word as ``period`` words later."""
    n, size, reached = len(words), 64, 0
    while True:
        first = start + step * reached
        room = min(size, n - period - first if step > 0 else first + 1)
        if room <= 0:
            return reached
        low = first if step > 0 else first - room + 1
        other = np.flatnonzero(words[low : low + room] != words[low + period : low + period + room])
        if len(other):
            return reached + int(other[0] if step > 0 else room - 1 - other[-1])
        reached, size = reached + room, size * 2


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word hashes, by start and period.

    A run cannot be extended, ``period`` is its smallest one, and its length is
    at least ``min_words`` and ``min_repeats`` periods.  ``min_words`` must be
    at least 24 and ``min_repeats`` at least 3.
    """
    if min_words < MIN_WORDS or min_repeats < MIN_REPEATS:
        raise ValueError(f"runs need at least {MIN_WORDS} words and {MIN_REPEATS} repeats")
    if len(words) < min_words:
        return []
    found: dict[tuple[int, int], int] = {}
    for starts, periods, width in _copies(words, min_words):
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        for (a, b), q in found.items():
            if q <= width:  # within a run of a smaller period, blocks only recur at its multiples
                left = (starts < a) | (starts + periods + width > b)
                starts, periods = starts[left], periods[left]
        while len(starts):
            at, q = int(starts[0]), int(periods[0])
            a = at - _reach(words, at - 1, q, -1)
            b = at + _reach(words, at, q, 1) + q
            if b - a >= max(min_words, min_repeats * q):
                found.setdefault((a, b), q)
            inside = (starts >= a) & (starts + periods + width <= b)
            done = periods == q if b - a < max(min_words, min_repeats * q) else periods % q == 0
            left = ~(inside & done)
            left[0] = False
            starts, periods = starts[left], periods[left]
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the periodic runs of every text, and write each text without their repeats.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    split at ASCII white space.  Returns a row per input row: ``doc_id``, ``runs``
    (an array of ``start`` word, ``length`` in words and ``period``, by start and
    period) and ``collapsed``: the words outside runs and the first period of
    each run, joined by single spaces.  A word goes if any run repeats it.  A null
    or blank text has no runs and an empty ``collapsed``.
    """

    def row(text: bytes | None) -> tuple[list[dict], bytes]:
        words = (text or b"").split()
        runs = periodic_runs(word_hashes(text or b""), min_words, min_repeats)
        if runs:
            stays = np.ones(len(words), bool)
            for start, length, period in runs:
                stays[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(stays)]
        return [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], b" ".join(words).decode("utf-8", "replace")

    return from_texts(docs, row, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the most repeated run, and digests of all runs and of the collapsed text.

    The run with the greatest ``length / period`` is reported (of equals the
    first, then the shortest period), with a thousand times that quotient,
    rounded down; all four values are null without a run.  ``runs_sha256`` is of
    the lines ``start,length,period``.
    """
    best = """aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))"""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.expr(best))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
