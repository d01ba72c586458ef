"""Words and hashes that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z (and no other letters) in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values so that each bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` word hashes, in order; empty if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i:i + count]
    return mix(out)


def columns_of(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[list[list]]:
    """The columns of each batch as Python lists, at most ``rows`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield [column.to_pylist() for column in part.columns]


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of a key's decimal text, modulo ``divisor``: a split that never depends on row order."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


FILTER_BITS = 24


def filter_of(values: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size with the low bits of an integer column, so that tasks can drop most other rows early."""
    low = F.col(column).bitwiseAND(F.lit(2**FILTER_BITS - 1))
    parts = (values.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(low).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")).collect())
    found = np.zeros(2**FILTER_BITS // 8, np.uint8)
    for row in parts:
        # part p has the values from (p - 1) * 32768 + 1 on; only 0 lies in part 0
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little"))
        places = (row.part - 1) * 32768 + 1 + bits if row.part else bits
        np.bitwise_or.at(found, places >> 3, (1 << (places & 7)).astype(np.uint8))
    return found


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the column behind a bitmap may have each value; False is certain."""
    low = values.astype(np.int64, copy=False) & (2**FILTER_BITS - 1)
    return (bitmap[low >> 3] >> (low & 7).astype(np.uint8)) & 1 == 1
