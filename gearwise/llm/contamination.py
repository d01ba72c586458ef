"""Benchmark passages in documents, also where their numbers, names or units have changed.

Texts are rewritten as templates: numbers, names and units become typed
placeholders.  Windows of template words are hashed and joined with those of the
benchmark.  Runs of joined windows that lie alike in a document and an item are a
match as far as the slots agree: an item's value always stands for one value in the
document.  Different values may have become the same one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwise.llm.words import columns_of, filter_of, may_hold, window_hashes, word_hashes
from gearwise.session import checkpoint_root

WIDTH, LEAST_WORDS = 8, 5
#: Units that follow a number, in lower case.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hrs ms hz khz mhz ghz w kw mw v a j kj c f k "
    "b kb mb gb tb % $ € £ ¥ usd eur gbp percent dollars euros pounds cents seconds minutes hours days weeks months "
    "years meters metres kilometers kilometres miles feet inches grams kilograms liters litres".split())
_EDGES = re.compile(r"^[^\w$€£¥%]+|[^\w$€£¥%]+$")
_NUMBER = re.compile(r"[$€£¥]?[+-]?\d[\d.,:/]*(?:%|[a-zA-Z]{1,3})?$")
_SENTENCE_ENDS = ".!?:;"
_LITERAL, _NUMBER_SLOT, _NAME, _UNIT = range(4)
_SLOTS = np.array([0, 0x1F3D5B79, 0x2E4C6A88, 0x3B597795], np.uint64)


class TemplateReader:
    """Template hashes and slots of texts; keeps what it has found out about each word."""

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.hashes = np.empty(0, np.uint64)
        self.traits = np.empty((0, 4), bool)

    def _learn(self, words: list[str]) -> None:
        bare = [_EDGES.sub("", word) for word in words]
        lower = [word.lower() for word in bare]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.hashes = np.concatenate([self.hashes, word_hashes([word.encode() for word in lower])])
        traits = [(_NUMBER.match(b) is not None, b.istitle() and b.isalpha(), low in UNITS, w[-1] in _SENTENCE_ENDS)
                  for w, b, low in zip(words, bare, lower)]
        self.traits = np.concatenate([self.traits, np.array(traits, bool).reshape(-1, 4)])

    def read(self, texts: list[str | None]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its words, the hash of each as it stands and as a template word, and the kind of each."""
        split = [(text or "").split() for text in texts]
        if len(self.index) > 1_000_000:
            self.__init__()
        if new := list(set().union(*split).difference(self.index)):
            self._learn(new)
        for words in split:
            at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            number, title, unit, ends = self.traits[at].T
            begins = np.concatenate([[True], ends[:-1]])[:len(words)]
            after_number = np.concatenate([[False], number[:-1]])[:len(words)]
            kinds = np.where(number, _NUMBER_SLOT, np.where(unit & after_number, _UNIT,
                                                            np.where(title & ~begins, _NAME, _LITERAL)))
            yield words, self.hashes[at], np.where(kinds == _LITERAL, self.hashes[at], _SLOTS[kinds]), kinds


def _ordinary(kinds: np.ndarray, width: int) -> np.ndarray:
    """How many ordinary words each window has."""
    literal = np.cumsum(np.concatenate([[0], kinds == _LITERAL]))
    return literal[width:] - literal[:-width]


def _values(words: list[str], kinds: np.ndarray, start: int, width: int) -> list[str | None]:
    return [_EDGES.sub("", words[i]).lower() if kinds[i] else None for i in range(start, start + width)]


def _first_kinds(word: str) -> list[int]:
    """What an item's first word can be in a document, where other text stands before it."""
    bare = _EDGES.sub("", word)
    if _NUMBER.match(bare):
        return [_NUMBER_SLOT]
    return [_LITERAL] + [_NAME] * (bare.istitle() and bare.isalpha()) + [_UNIT] * (bare.lower() in UNITS)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of template words, and of the words as they stand where few are ordinary; short items are one window."""
    reader = TemplateReader()
    for ids, texts in columns_of(batches, 200):
        found: list[tuple] = []
        for key, (words, plain, hashes, kinds) in zip(ids, reader.read(texts)):
            if not words:
                continue
            width, exact = min(WIDTH, len(words)), set()
            for number, first in enumerate(_first_kinds(words[0])):
                kinds[0], hashes[0] = first, _SLOTS[first] if first else plain[0]
                windows, ordinary = window_hashes(hashes, width).view(np.int64), _ordinary(kinds, width)
                for start in range(1 if number else len(windows)):
                    if ordinary[start] >= LEAST_WORDS:
                        found.append((key, start, int(windows[start]), _values(words, kinds, start, width), len(words), 0))
                    else:
                        exact.add(start)
            windows = window_hashes(plain, width).view(np.int64)
            found += [(key, start, int(windows[start]), _values(words, kinds, start, width), len(words), 1)
                      for start in exact]
        yield _batch(found, ["id", "start", "window", "slots", "size", "exact"])


def _document_windows(batches: Iterator[pa.RecordBatch], present: np.ndarray,
                      forms: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """The windows that items may have, of template words and of the words as they stand."""
    reader = TemplateReader()
    for ids, texts in columns_of(batches, 200):
        found: list[tuple] = []
        for key, (words, plain, hashes, kinds) in zip(ids, reader.read(texts)):
            for width, exact in forms:
                if len(words) < width:
                    continue
                windows = window_hashes(plain if exact else hashes, width).view(np.int64)
                use = np.flatnonzero(may_hold(present, windows))
                if len(use) and not exact:
                    use = use[_ordinary(kinds, width)[use] >= LEAST_WORDS]
                found += [(key, start, int(windows[start]), _values(words, kinds, start, width)) for start in use.tolist()]
        yield _batch(found, ["id", "start", "window", "slots"])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.list_(pa.string()) if name == "slots" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(names), kinds)], names)


_SCHEMA = "id long, start long, window long, slots array<string>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least_run: int = 13) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the extent of the match.

    Returns (id, item, start: the document word where the item would begin, words:
    how many words of the item are covered, slots: how many of its values are
    filled in), a row for each place.  A match covers ``least_run`` words or, if it
    is shorter, the whole item.  Where fewer than 5 words of a window are ordinary,
    the words have to be the same, so an item of one word is found wherever that
    word stands.  Nulls are empty texts; rows without an id take no part.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("id is not null")
    known = items.mapInArrow(_item_windows, f"{_SCHEMA}, size long, exact long").checkpoint()
    present = filter_of(known, "window")
    forms = [tuple(row) for row in known.select(F.size("slots"), "exact").distinct().collect()]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    windows = texts.mapInArrow(lambda batches: _document_windows(batches, present, forms), _SCHEMA)
    joined = windows.join(known.drop("exact").toDF("item", "item_start", "window", "item_slots", "size"), "window")
    values = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p.item_slots.isNotNull() & p.slots.isNotNull())
    runs = (joined.groupBy("id", "item", "size", (F.col("start") - F.col("item_start")).alias("start"))
            .agg(F.collect_set(F.struct("item_start", F.size("slots").alias("width"), values.alias("values"))).alias("windows")))
    return (runs.mapInArrow(_longest_runs, "id long, item long, size long, start long, words long, filled long")
            .where(F.col("words") >= F.least(F.lit(least_run), "size"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "start", "words", F.col("filled").alias("slots")).distinct())


def _longest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for *keys, places in columns_of(batches):
        found = [consistent_run([(w["item_start"], w["width"], [(v["item_slots"], v["slots"]) for v in w["values"]])
                                 for w in windows]) for windows in places]
        yield _batch([(*key, *run) for key, run in zip(zip(*keys), found)], ["id", "item", "size", "start", "words", "filled"])


def consistent_run(windows: list[tuple[int, int, list[tuple[str, str]]]]) -> tuple[int, int]:
    """The most words that windows in a row cover while each item value stands for one value, and how many values."""
    windows = sorted(windows)
    seen: dict[str, dict[str, int]] = {}
    first, best, covered = 0, (0, 0, 0), [0]
    for last, (start, width, values) in enumerate(windows):
        covered.append(covered[-1] + (min(width, start - windows[last - 1][0]) if last else width))
        for value, stands_for in values:
            others = seen.setdefault(value, {})
            first = max([first, *(at + 1 for other, at in others.items() if other != stands_for)])
            others[stands_for] = last
        if first <= last:
            best = max(best, (covered[last + 1] - covered[first + 1] + width, -first, last))
    words, first, last = best[0], -best[1], best[2]
    return words, len({pair for *_, values in windows[first:last + 1] for pair in values}) if words else 0
