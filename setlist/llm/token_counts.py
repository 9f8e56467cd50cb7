"""Token counts by greedy longest match, from one linear pass of an automaton that never builds the pieces."""

from __future__ import annotations

import base64
import os
import re
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from setlist.llm.batches import from_texts

CHUNKS = re.compile(rb" ?[A-Za-z\x80-\xff]+| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\xff]+|\s")
REMEMBERED = 400_000  # chunks whose count a task keeps


class PieceCounter(dict):
    """Number of greedy longest-match pieces of a chunk of bytes; a chunk that cannot be cut counts as one.

    Nodes of the vocabulary's trie carry a failure link, the node to go on from
    when the next byte does not fit, and the number of pieces that are then
    complete.  Each byte moves down the trie once, so a chunk takes linear
    time.  As a dict it remembers chunks already counted.
    """

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        self.down: dict[int, int] = {}  # node * 256 + byte -> child
        whole, order = {0: False}, [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                at = node << 8 | byte
                if at not in self.down:
                    self.down[at] = len(order)
                    order.append((node, byte))
                node = self.down[at]
            whole[node] = True
        depth = [0] * len(order)
        for node, (parent, _) in enumerate(order[1:], 1):
            depth[node] = depth[parent] + 1
        self.fail, self.done = [-1] * len(order), [0] * len(order)
        for node in sorted(range(1, len(order)), key=depth.__getitem__):
            if whole.get(node):
                self.fail[node], self.done[node] = 0, 1
                continue
            parent, byte = order[node]
            back, count = self.fail[parent], self.done[parent]
            while back >= 0 and (back << 8 | byte) not in self.down:
                back, count = self.fail[back], count + self.done[back]
            if back >= 0:
                self.fail[node], self.done[node] = self.down[back << 8 | byte], count

    def __missing__(self, chunk: bytes) -> int:
        down, fail, done = self.down, self.fail, self.done
        node = count = 0
        for byte in chunk:
            while (child := down.get(node << 8 | byte, -1)) < 0 and node >= 0:
                count += done[node]
                node = fail[node]
            if node < 0:
                break
            node = child
        while node > 0:
            count += done[node]
            node = fail[node]
        count = 1 if node < 0 else count
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) < 64:
            self[chunk] = count
        return count


_COUNTERS: dict[int, PieceCounter] = {}


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 text and its number per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``n_chunks`` of every row's whole text.

    A text is cut into chunks - letters, digits or marks, each with the space
    before it, and single other white space - and each chunk into the longest
    pieces from its start.  Null and empty texts have no token.  The vocabulary
    travels with the tasks, which build the automaton once per worker.
    """
    known = hash(tuple(pieces))
    packed = b"".join(len(p).to_bytes(2, "little") + p for p in pieces)

    def unpack() -> list[bytes]:
        out, at = [], 0
        while at < len(packed):
            size = int.from_bytes(packed[at : at + 2], "little")
            out.append(packed[at + 2 : at + 2 + size])
            at += 2 + size
        return out

    def count(text: bytes | None) -> tuple[int, int]:
        if known not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[known] = PieceCounter(unpack())
        counter, total, chunks = _COUNTERS[known], 0, 0
        matches = (m.group() for m in CHUNKS.finditer(text or b""))
        while found := list(islice(matches, 100_000)):
            total, chunks = total + sum(map(counter.__getitem__, found)), chunks + len(found)
        return total, chunks

    return from_texts(docs, count, "n_tokens long, n_chunks long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every text of ``documents``, with the multilingual vocabulary in the folder TOKENIZER_DIR."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), pieces)
