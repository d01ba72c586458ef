"""Pack tokenised examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
tokens that bear loss.  It is filled from a pool of waiting pieces.  Of those that
fit, the one with the largest dot product of its needs and the room that is left
goes in next, so that a sequence doesn't run out of one thing while the others lie
idle.  When nothing fits whole, a piece is cut to fill the gap.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.llm.words import columns_of

POOL = 512
CACHED_WORDS, LONGEST_CACHED = 400_000, 64
END = np.zeros(1, "<u4").tobytes()

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where white space continues over a space, its tokens depend on more than the word that follows.
_WIDE_SPACE = re.compile(r"\s (?:\s|$)|^ ")


class TextEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers; the dictionary keeps those of frequent words."""

    def __init__(self, rank_file: str):
        lines = Path(rank_file).read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ids = tiktoken.Encoding("texts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return np.array(self._ids.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(" " + word)
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text):
            return self._encode(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *words = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, words))


class Packer:
    """Sequences of pieces (example, start, length), filled from a pool of waiting examples."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int):
        self.limits = max_tokens, max_segments, max_loss_tokens
        self.examples: list = [None] * POOL
        self.start, self.quiet, self.loss = (np.zeros(POOL, np.int64) for _ in range(3))
        self.waiting = 0

    def add(self, example: object, quiet: int, loss: int) -> Iterator[list[tuple]]:
        """Take in an example with ``quiet`` tokens without loss, then ``loss`` with it; yield what fills up."""
        k = int(np.argmin(self.quiet + self.loss))
        self.examples[k], self.start[k], self.quiet[k], self.loss[k] = example, 0, quiet, loss
        self.waiting += 1
        while self.waiting == POOL:
            yield self._sequence()

    def rest(self) -> Iterator[list[tuple]]:
        while self.waiting:
            yield self._sequence()

    def _sequence(self) -> list[tuple]:
        tokens, segments, loss = self.limits
        pieces = []
        while tokens and segments and self.waiting:
            sizes = self.quiet + self.loss
            fits = (sizes > 0) & (sizes <= tokens) & (self.loss <= loss)
            if fits.any():
                # every example takes one segment, so that limit adds the same to each product
                room = tokens / self.limits[0] ** 2, loss / self.limits[2] ** 2
                k = int(np.argmax(np.where(fits, sizes * room[0] + self.loss * room[1], -1)))
                length = int(sizes[k])
            else:
                most = np.minimum(np.minimum(sizes, tokens), self.quiet + loss)
                k = int(np.argmax(most))
                length = int(most[k])
                if not length:
                    break
            pieces.append((self.examples[k], int(self.start[k]), length))
            quiet = min(length, int(self.quiet[k]))
            self.start[k] += length
            self.quiet[k] -= quiet
            self.loss[k] -= length - quiet
            tokens, segments, loss = tokens - length, segments - 1, loss - (length - quiet)
            if length == sizes[k]:
                self.examples[k] = None
                self.waiting -= 1
        return pieces


def pack_sequences(examples: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   prompt_col: str | None = None, max_tokens: int = 1024, max_segments: int = 256,
                   max_loss_tokens: int = 1024) -> DataFrame:
    """Tokenise examples and pack every token into sequences of at most ``max_tokens``.

    ``rank_file`` is a byte-pair vocabulary with a token and its rank on each line,
    at a path that every executor has.  An example is its prompt, whose tokens bear
    no loss, then its text, then id 0, each of which does.  Nulls count as empty, so
    that such an example is one id 0.  Rows with equal ids are examples of their own.

    Returns a row for each piece: the id, start (the example's tokens before it),
    length, ids (little-endian unsigned 32-bit integers), loss_tokens, doc_tokens
    (the example's length), sequence_id and offset (the piece's place there).
    Each task packs the rows that it reads, so only its last few sequences can have
    much room left; no data are shuffled.  An empty table gives no pieces.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    rows = examples.select(F.col(id_col).cast("long").alias("id"), F.coalesce(prompt, F.lit("")).alias("prompt"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    limits = (max_tokens, max_segments, max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("each limit of a sequence must be 1 or more")
    return rows.mapInArrow(
        lambda batches: _packed(batches, rank_file, limits),
        "id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, "
        "sequence_id long, offset long").withColumnRenamed("id", id_col)


def _packed(batches: Iterator[pa.RecordBatch], rank_file: str, limits: tuple) -> Iterator[pa.RecordBatch]:
    encode = TextEncoder(rank_file)
    packer = Packer(*limits)
    numbers = count(TaskContext.get().partitionId() << 40)
    rows: list[tuple] = []

    def place(pieces: list[tuple]) -> None:
        number, offset = next(numbers), 0
        for (key, ids, quiet), start, length in pieces:
            loss = start + length - max(start, min(quiet, start + length))
            rows.append((key, start, length, ids[4 * start:4 * (start + length)], loss, len(ids) // 4, number, offset))
            offset += length

    def batch() -> pa.RecordBatch:
        names = ["id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        rows.clear()
        return out

    for keys, prompts, texts in columns_of(batches):
        for key, prompt, text in zip(keys, prompts, texts):
            before = encode(prompt) if prompt else b""
            ids = before + encode(text) + END
            for pieces in packer.add((key, ids, len(before) // 4), len(before) // 4, (len(ids) - len(before)) // 4):
                place(pieces)
            if len(rows) >= 500:
                yield batch()
    for pieces in packer.rest():
        place(pieces)
    if rows:
        yield batch()
