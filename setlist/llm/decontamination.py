"""Benchmark items leaked into documents, found even when their numbers, names and units were exchanged.

Texts become templates: numbers, names and units turn into typed
placeholders.  Windows of template words are looked up in a hash table of the
benchmark's windows, and the words behind the placeholders must then fit: an
item's value has to stand for the same value all through a copy.

A capitalised word that begins a sentence may be a name or not, so texts have
two templates: one with such words as they are, one with names in their place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.batches import from_texts, where_text
from setlist.llm.hashing import run_hashes

WINDOW = 8  # template words
SENTENCE = 5  # an item of fewer words is only found unchanged, as a sentence of its own
TEXT = 3  # an item of fewer words is only found as a whole text
COVERED = 0.5  # share of the windows of an item of PASSAGE words or more that a leak holds, unless it holds a passage
PASSAGE = 13  # words copied in one piece that prove a leak, however long the item is
UNCHANGED = 3  # words that a window must share with the item if its sentences may begin with other names
PART_CHARS = 8_000_000  # benchmark text that one pass over the documents looks for

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_FIGURE = re.compile(r"\d+([.,:/]\d+)*")
_MEASURE = re.compile(r"([\W_]*\d+(?:[.,:/]\d+)*)-?([^\W\d_]+[\W_]*)")  # a number and its unit in one word
# Units of measure that may follow a number, as singular, plural or symbol.
UNITS = frozenset(
    "mm cm m km g kg mg t l ml s h min ms mph kmh inch inches foot feet yard yards mile miles ounce ounces pound pounds "
    "gram grams kilogram kilograms ton tons liter liters litre litres meter meters metre metres kilometer kilometers "
    "kilometre kilometres second seconds minute minutes hour hours day days week weeks month months year years dollar "
    "dollars euro euros cent cents percent degree degrees".split()
)
NUMBER, NAME, UNIT, SKIPPED, FIRST_WORD = 1, 2, 3, 4, 10  # codes; marks without a word are skipped
# Flags: first letter alone is a capital; a unit; ends a sentence; a number with its unit.
_CAPITAL, _UNIT, _STOP, _JOINED = 1 << 40, 1 << 41, 1 << 42, 1 << 43


def bare(word: str) -> str:
    """A word in lower case, without the marks around it."""
    return _EDGES.sub("", word).lower()


class Lexicon(dict):
    """Codes and flags of words as they are written; words that the benchmark never uses have code 0."""

    def __init__(self, words: dict[str, int]):
        super().__init__()
        self.words = words

    def __missing__(self, written: str) -> int:
        word = _EDGES.sub("", written)
        low = word.lower()
        code = SKIPPED if not word else NUMBER if _FIGURE.fullmatch(word) else self.words.get(low, 0)
        code |= _UNIT * (low in UNITS) | _CAPITAL * (len(word) > 1 and word[0].isupper() and word[1:].islower())
        code |= _STOP * written.endswith((".", "!", "?"))
        code |= _JOINED * bool((m := _MEASURE.fullmatch(written)) and bare(m[2]) in UNITS)
        if len(self) < 300_000:
            self[written] = code
        return code


def templates(text: str, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The codes of a text's words, placeholders in place, the same with names at sentence starts, and the words as written."""
    written = text.split()
    codes = np.fromiter(map(lexicon.__getitem__, written), np.int64, len(written))
    if (joined := codes & _JOINED).any():
        written = [part for w, j in zip(written, joined.tolist(), strict=True) for part in (_MEASURE.fullmatch(w).groups() if j else (w,))]
        codes = np.fromiter(map(lexicon.__getitem__, written), np.int64, len(written))
    plain = codes & (_CAPITAL - 1)
    if (plain == SKIPPED).any():
        kept = np.flatnonzero(plain != SKIPPED)
        codes, plain, written = codes[kept], plain[kept], [written[i] for i in kept]
    before = np.concatenate([[_STOP], codes[:-1]])[: len(codes)]
    capital = (codes & _CAPITAL) > 0
    named = np.where(capital, NAME, plain)
    plain[capital & ((before & _STOP) == 0)] = NAME
    measures = ((codes & _UNIT) > 0) & ((before & (_CAPITAL - 1)) == NUMBER)
    plain[measures] = named[measures] = UNIT
    return plain, named, written


class Benchmark:
    """Window hashes of a bounded part of the benchmark."""

    def __init__(self, items: list[tuple[int, str]]):
        words = {bare(w) for _, text in items for w in text.split()}
        self.lexicon = Lexicon({w: k for k, w in enumerate(sorted(words), FIRST_WORD)})
        self.items, hashes = [], []
        for item_id, text in items:
            codes, named, tokens = templates(text, self.lexicon)
            if len(codes):
                # A copy's first word may look like a name, so a short item has two windows.
                width = min(WINDOW, len(codes) - (len(codes) >= SENTENCE))
                found = run_hashes(codes.astype(np.uint64), width)
                hashes += [(width, h, len(self.items), at, False) for at, h in enumerate(found.tolist())]
                other = run_hashes(named.astype(np.uint64), width)
                hashes += [(width, int(other[at]), len(self.items), at, True) for at in np.flatnonzero(other != found).tolist()]
                self.items.append((item_id, (codes, named), [bare(t) for t in tokens], len(found)))
        self.widths = sorted({h[0] for h in hashes})
        self.at: dict[int, list[tuple[int, int, bool]]] = {}
        for _, h, item, at, starts in hashes:
            self.at.setdefault(h, []).append((item, at, starts))
        self.known = {w: np.unique(np.array([h[1] for h in hashes if h[0] == w], np.uint64)) for w in self.widths}

    def leaks(self, text: str) -> list[tuple[int, float, bool]]:
        """``(item_id, share of its windows found, slots unchanged)`` of each item that the text holds."""
        codes, named, tokens = templates(text, self.lexicon)
        hits: dict[int, set[tuple[int, int, bool, int]]] = {}
        for form in (codes, named):
            gaps, words = np.concatenate([[0], np.cumsum(form == 0)]), form.astype(np.uint64)
            for width in self.widths:
                if len(form) < width:
                    continue
                full = np.flatnonzero(gaps[width:] == gaps[:-width])
                if not len(full):
                    continue
                windows, known = run_hashes(words, width)[full], self.known[width]
                for k in np.flatnonzero(known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows):
                    for item, at, starts in self.at[int(windows[k])]:
                        hits.setdefault(item, set()).add((int(full[k]), at, starts, width))
        out = []
        for item, found in hits.items():
            item_id, forms, words, total = self.items[item]
            if len(words) < PASSAGE:
                copies = [_whole_copy(line, forms, words, (codes, named), tokens) for line in {start - at for start, at, _, _ in found}]
                if any(copy is not None for copy in copies):
                    out.append((item_id, 1.0, any(copies)))
                continue
            if len({at for _, at, _, _ in found}) < min(COVERED * total, PASSAGE - WINDOW + 1):
                continue
            fitting = _fitting(sorted(found), forms, words, tokens)
            best, same = max(_largest_copy([f for f in fitting if not f[2]]), _largest_copy(_aligned(fitting)))
            if best >= COVERED * total or _longest_passage(fitting, len(words) - total + 1, words, tokens) >= PASSAGE:
                out.append((item_id, best / total, same))
        return out


Slots = dict[tuple[int, str], str]  # what an item's numbers, names and units are in a text
Match = tuple[int, int, bool, Slots]  # a window's place in the text and in the item, whether names may begin its sentences, its slots


def _whole_copy(line: int, item: tuple[np.ndarray, np.ndarray], words: list[str], text: tuple[np.ndarray, np.ndarray], tokens: list[str]) -> bool | None:
    """Whether the copy of a short item that begins at ``line`` kept its numbers, names and units; None if it is no whole copy.

    Each word must be there in its place, or a value of the same type where the
    item has a number, name or unit.
    """
    end = line + len(words)
    if line < 0 or end > len(tokens):
        return None
    values = [bare(t) for t in tokens[line:end]]
    if len(words) < SENTENCE:
        alone = line == 0 and end == len(tokens)
        begins = line == 0 or tokens[line - 1].endswith((".", "!", "?", ":")) or tokens[line][:1].isupper()
        sentence = len(words) >= TEXT and begins and (end == len(tokens) or tokens[end - 1].endswith((".", "!", "?")))
        return True if values == words and (alone or sentence) else None
    slots: dict[str, str] = {}
    for k, (word, value) in enumerate(zip(words, values, strict=True)):
        if word != value:
            kind = item[0][k]
            if kind >= FIRST_WORD or kind not in (text[0][line + k], text[1][line + k]):
                return None
        if slots.setdefault(word, value) != value:
            return None
    return values == words


def _fitting(found: list[tuple[int, int, bool, int]], forms: tuple[np.ndarray, np.ndarray], words: list[str], tokens: list[str]) -> list[Match]:
    """The windows in which each value of the item stands for one value."""
    out: list[Match] = []
    for start, at, starts, width in found:
        if starts and out and out[-1][:2] == (start, at):
            continue  # it fits without other names at sentence starts
        slots, fits = {}, True
        for k in np.flatnonzero(forms[starts][at : at + width] < FIRST_WORD).tolist():
            value = bare(tokens[start + k])
            fits &= slots.setdefault((int(forms[starts][at + k]), words[at + k]), value) == value
        if fits and starts:
            fits = sum(bare(tokens[start + k]) == words[at + k] for k in range(width)) >= UNCHANGED
        if fits:
            out.append((start, at, starts, slots))
    return out


def _aligned(found: list[Match]) -> list[Match]:
    """One window of the item for each place: where sentences are alike, the one in line with most others."""
    lines = Counter(start - at for start, at, _, _ in found)
    best: dict[int, Match] = {}
    for match in found:
        start, at = match[:2]
        if start not in best or lines[start - at] > lines[start - best[start][1]]:
            best[start] = match
    return list(best.values())


def _largest_copy(found: list[Match]) -> tuple[int, bool]:
    """Most windows of one copy whose slots agree, and whether all its slots kept their values."""
    best, covered, values = (0, True), set(), {}
    for _, at, _, slots in found:
        if any(values.get(slot, value) != value for slot, value in slots.items()):  # another copy begins
            best, covered, values = max(best, (len(covered), _unchanged(values))), set(), {}
        covered.add(at)
        values |= slots
    return max(best, (len(covered), _unchanged(values)))


def _longest_passage(found: list[Match], width: int, words: list[str], tokens: list[str]) -> int:
    """Most words that are the same in the text and the item within one unbroken run of windows whose slots agree."""
    best, runs = 0, {}
    for start, at, _, slots in found:
        line = start - at
        end, same, values = runs.get(line, (-1, 0, {}))
        if start > end or any(values.get(slot, value) != value for slot, value in slots.items()):
            end, same, values = start, 0, {}
        same += sum(bare(tokens[k]) == words[k - line] for k in range(end, start + width))
        runs[line] = start + width, same, values | slots
        best = max(best, same)
    return best


def _unchanged(values: Slots) -> bool:
    return all(slot[1] == value for slot, value in values.items())


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of about PART_CHARS characters, so that a task's table stays bounded."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().distinct()
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1
    for part in range(parts):
        yield Benchmark([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``covered`` and ``verbatim`` for each benchmark item found in a document.

    A document holds an item if it has COVERED of its template windows, or a
    passage of it with PASSAGE unchanged words.  Of an item with fewer than
    PASSAGE words it must hold every word in order, though numbers, names and
    units may be others; of one with fewer than SENTENCE words the very words, as
    a sentence or, below TEXT words, as the whole text.  ``covered`` is the share of the
    windows that one copy holds, ``verbatim`` whether numbers, names and units
    are unchanged as well.
    Words are split at white space.  Null and empty texts hold nothing.  Items
    without id or text, or with fewer than SHORTEST words, are not looked for;
    equal items are each reported.  A benchmark of more than PART_CHARS
    characters takes several passes over the documents.
    """
    found = None
    for table in _parts(benchmark):

        def search(text: bytes | None, table: Benchmark = table) -> tuple[list[dict]]:
            leaks = table.leaks(text.decode("utf-8", "replace")) if text else []
            return ([dict(zip(("item_id", "covered", "verbatim"), leak, strict=True)) for leak in leaks],)

        rows = from_texts(docs, search, "leaks array<struct<item_id: bigint, covered: double, verbatim: boolean>>").where("size(leaks) > 0")
        found = rows if found is None else found.unionByName(rows)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, found as by :func:`benchmark_leaks`; no text is moved."""
    for table in _parts(benchmark):

        def clean(text: bytes | None, table: Benchmark = table) -> bool:
            return not text or not table.leaks(text.decode("utf-8", "replace"))

        docs = where_text(docs, clean)
    return docs


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
