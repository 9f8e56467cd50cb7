"""Spelling variants: words one edit apart, found by scanning sorted word lists.

Two words one edit apart agree in their first or their last half, so words are
grouped by either half.  In a group's sorted list, neighbours share prefixes
and with them rows of the edit matrix, of which only the three cells around
the diagonal can stay below two.  As soon as a row exceeds one edit, all words
that share the prefix are skipped at once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.batches import texts
from setlist.llm.meetings import CELL, dealt

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
AT_ONCE = 200_000  # different words that a task counts before it hands them on
BLOCK_WORDS = 20_000  # words of one half that a task lists at a time
LAST = "\U0010ffff"

_LOWER = {c: c + 32 for c in range(65, 91)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``n``: how often each run of Latin letters occurs in all texts, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for part in texts(batch):
                for text in part:
                    seen.update(LETTERS.findall((text or b"").decode("utf-8", "replace").translate(_LOWER)))
                    if len(seen) > AT_ONCE:
                        yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                        seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    each = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return each.groupBy("word").agg(F.sum("n").alias("n"))


def _shared(a: str, b: str) -> int:
    """Length of the common prefix."""
    for k, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return k
    return min(len(a), len(b))


def one_edit_apart(word: str, listed: list[str], start: int, end: int) -> list[int]:
    """Places in ``listed[start:end]``, sorted, of the words that differ from ``word`` by exactly one code point.

    ``rows[d]`` holds the edits between the first ``d`` letters of a listed word
    and the first ``d - 1``, ``d`` and ``d + 1`` letters of ``word``.
    """
    found, rows, last, size = [], [(9, 0, 1)], "", len(word)
    at = start
    while at < end:
        other = listed[at]
        depth = min(_shared(last, other), len(rows) - 1)
        del rows[depth + 1 :]
        last = other
        under, on, over = rows[-1]
        while depth < len(other) and (under < 2 or on < 2 or over < 2):
            letter = other[depth]
            new_under = min(on + 1, under + (depth == 0 or letter != word[depth - 1])) if depth <= size else 9
            new_on = min(on + (letter != word[depth]), over + 1, new_under + 1) if depth < size else 9
            over = min(over + (letter != word[depth + 1]), new_on + 1) if depth + 1 < size else 9
            under, on = new_under, new_on
            rows.append((under, on, over))
            depth += 1
        if under > 1 and on > 1 and over > 1:
            at = bisect_left(listed, other[:depth] + LAST, at + 1, end)
            continue
        gap = size - len(other)
        if -1 <= gap <= 1 and other != word and rows[-1][gap + 1] == 1:
            found.append(at)
        at += 1
    return found


def _near(cell: pd.DataFrame) -> pd.DataFrame:
    """For words of a cell, the number of near words found in it and the best of them.

    ``shorter`` is the length of the shorter word of the pairs to be found,
    ``ending`` tells whether words are grouped by their last half; pairs that
    agree in both halves are left to the first one.
    """
    tally: dict[str, list] = {}

    def meet(a: tuple[str, int], b: tuple[str, int]) -> None:
        for (word, _), (other, n) in ((a, b), (b, a)):
            best = tally.setdefault(word, [0, -n, other])
            best[0] += 1
            best[1:] = min(best[1:], [-n, other])

    for (shorter, ending), group in cell.groupby(["shorter", "ending"]):
        half = int(shorter) // 2
        turn = slice(None, None, -1 if ending else 1)
        rows = sorted((w[turn], w, int(n), s) for w, n, s in zip(group["word"], group["n"], group["side"].fillna(-1)))
        for side in sorted({r[3] for r in rows}):
            others = [r for r in rows if side == -1 or r[3] != side]
            listed = [r[0] for r in others]
            for turned, word, n, own in rows:
                if own != side or len(word) != shorter:
                    continue
                start = bisect_left(listed, turned[:half])
                end = bisect_left(listed, turned[:half] + LAST, start)
                for at in one_edit_apart(turned, listed, start, end):
                    _, other, m, _ = others[at]
                    once = len(other) > shorter or (side == -1 and word < other) or side == 0
                    if once and not (ending and word[:half] == other[:half]):
                        meet((word, n), (other, m))
    return pd.DataFrame([(w, c, -n, o) for w, (c, n, o) in tally.items()], columns=["word", "n_near", "near_n", "near"])


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """``word``, ``n_near``, ``near_n``, ``near``: for words with near ones their number and the most frequent of them.

    ``words`` has different words of at least ``min_letters`` code points with
    their counts ``n``.
    """
    size = F.length("word")
    lengths = F.when(size > min_letters, F.array(size, size - 1)).otherwise(F.array(size))
    halves = (
        words.select("word", "n", F.explode(lengths).alias("shorter"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("ending"))
        .withColumn("half", F.expr("if(ending, right(word, shorter div 2), left(word, shorter div 2))"))
        .select("word", "n", "shorter", "ending", F.xxhash64("shorter", "ending", "half").alias("area"))
        .select("*", F.lit(None).cast("long").alias("part"), F.lit(1).alias("weight"))
    )
    cells = dealt(halves, BLOCK_WORDS).groupBy(*CELL)
    found = cells.applyInPandas(_near, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.col1")).alias("near_n"), "best.near"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word``, ``root``: the end of each word's chain of forms, by following twice as many links each time."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the rare spellings of all texts under the frequent word that they are one edit from.

    ``docs`` needs ``text``; other columns are ignored.  Returns a row per word
    of at least ``min_letters`` letters (Latin ones; A-Z in lower case) that
    occurs ``min_count`` times or more: ``word``, ``form`` (its most frequent
    near word, of equals the first by code point, if that is at least ``times``
    as frequent), ``root`` (the end of the chain of forms, or the word itself),
    ``n``, ``n_near`` (its near words: one code point inserted, deleted or
    replaced) and ``form_n``.  Null and empty texts hold no words.
    """
    if min_letters < 2 or times < 2:
        raise ValueError("spelling variants need words of 2 letters or more, and forms at least twice as frequent")
    words = word_counts(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_letters)).checkpoint()
    near = words.join(near_words(words, min_letters), "word", "left")
    fits = F.col("near_n") >= times * F.col("n")
    formed = near.select(
        "word", F.when(fits, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
