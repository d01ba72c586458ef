"""Operators on documents, against brute force, on small rows made up for the tests."""

import os
import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gearwise.llm import packing
from gearwise.llm.contamination import benchmark_matches
from gearwise.llm.near_duplicates import near_duplicates
from gearwise.llm.packing import Packer, TextEncoder, pack_sequences
from gearwise.llm.words import filter_of, lower_words, may_hold
from gearwise.operators.components import connected_components

SCHEMA = "doc_id long, text string, id string, component long, hash string, n int, row string"


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1, "y", 2, "z") for k, t in texts], SCHEMA)


def made_up_texts(seed=1):
    """Random words, with edited copies of some texts, exact copies, and odd texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice((5, 30, 80)))]
        for _ in range(draw.choice((1, 4, 9))):
            copy = list(base)
            for _ in range(draw.choice((0, 0, 1, 2, 3))):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "one", "One", "two words", "Ä ä", "ä ä", "long " * 5000]
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


def components_by_brute_force(texts, width, percent):
    sets = {}
    for key, text in texts:
        words = lower_words(text)
        k = min(width, len(words))
        sets[key] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize("seed,width", [(1, 4), (2, 5)])
def test_near_duplicates_match_brute_force(spark, seed, width):
    texts = made_up_texts(seed)
    rows = near_duplicates(table(spark, texts), shingle_words=width).collect()
    want = components_by_brute_force(texts, width, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    rows = near_duplicates(table(spark, [(None, "a b c d e f"), (7, "a b c d e f"), (7, None), (3, "A b c d e f")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("3", "3", True), ("7", "3", False), ("7", "3", False), ("None", "None", True)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 20)] + [(50, k) for k in range(51, 70)] + [(90, 90), (31, 30), (31, 30)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{k: 50 for k in range(50, 70)}, 30: 30, 31: 30}


def test_bitmap_has_every_value(spark):
    values = [0, 1, 32767, 32768, 32769, 2**24 - 1, 2**24, -1, -5, 2**62 + 17]
    bitmap = filter_of(spark.createDataFrame([(v,) for v in [*values, None]], "v long"), "v")
    assert may_hold(bitmap, np.array(values)).all()
    assert not may_hold(bitmap, np.array([2, 100, 70000])).any()


def test_packing_is_an_exact_round_trip(spark, rank_file):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(rank_file.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    texts = made_up_texts() + [(1, "a  b\n \n c   d "), (2, " lead  　 x's don't \U0001f600"), (3, "x " * 3000), (3, "again")]
    want = sorted((k, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for k, t in texts)
    rows = pack_sequences(table(spark, texts).coalesce(1), rank_file).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) == r.length > 0
        docs[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted((k, tuple(np.concatenate([ids for _, ids in sorted(p, key=lambda x: x[0])]).tolist()))
                  for (k, _), p in docs.items()) == want
    used = []
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        used.append(sum(n for _, n in pieces))
    assert max(used) <= 1024 and sorted(used)[1:] == [1024] * (len(used) - 1)
    assert pack_sequences(table(spark, []), rank_file).count() == 0


def test_packed_pieces_are_handed_on_in_small_parts(rank_file, monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rows = pa.record_batch([list(range(3500)), [""] * 3500, ["made up"] * 3500], ["id", "prompt", "text"])
    parts = list(packing._packed(iter([rows]), rank_file, (1024, 256, 1024)))
    assert {key for part in parts for key in part["id"].to_pylist()} == set(range(3500))
    assert max(part.num_rows for part in parts) < 1500


def test_packer_keeps_all_three_limits():
    draw, packer, done = random.Random(3), Packer(100, 4, 60), []
    items = {k: (draw.randrange(0, 150), draw.randrange(1, 120)) for k in range(1500)}
    for k, (quiet, loss) in items.items():
        done += packer.add(k, quiet, loss)
    done += packer.rest()
    covered = defaultdict(int)
    for pieces in done:
        loss = sum(start + n - max(start, min(items[k][0], start + n)) for k, start, n in pieces)
        assert pieces and sum(n for *_, n in pieces) <= 100 and len(pieces) <= 4 and loss <= 60
        for k, start, n in pieces:
            assert start == covered[k]
            covered[k] += n
    assert covered == {k: sum(item) for k, item in items.items()}


def test_encoder_agrees_with_whole_texts(rank_file):
    encode = TextEncoder(rank_file)
    for text in ("", " ", "a", " a b", "a\n b", "a\n\n b  c", "don't  stop\t now ", "x" * 200 + " y"):
        assert encode(text) == encode._encode(text)


def test_benchmark_passages_with_other_values(spark):
    # made-up questions and documents
    items = [(1, "On most days Anna walks 12 km to the old school and rests, how far does Anna walk in 6 hours without any rest at all?"),
             (2, "too short"), (3, None), (4, "every plain word of this passage stands in the document exactly as it was written here before")]
    asked = "how far does {0} walk in {2} hours without any rest at all?"
    docs = [(1, "Intro text. On most days Berta walks 40 km to the old school and rests, " + asked.format("Berta", 0, 9) + " The end."),
            (2, "Intro text. On most days Berta walks 40 km to the old school and rests, " + asked.format("Carla", 0, 9)),
            (3, "so " + items[3][1] + " and more"), (4, "nothing of that kind is in here at all"), (5, None), (5, ""),
            (None, items[3][1]), (6, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(table(spark, docs), benchmark).collect()
    # in document 2 two names stand for one of the item; the 22 words after the first agree
    assert sorted((r.doc_id, r.item_id, r.words) for r in found) == [(1, 1, 26), (2, 1, 22), (3, 4, 17), (6, 2, 2)]
    assert benchmark_matches(table(spark, []), benchmark).count() == 0
    assert benchmark_matches(table(spark, docs), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found(spark):
    # made-up questions and documents
    items = [(1, "Name the largest moon of Saturn"), (2, "Add 12 15 18 21 24 27 30 33 now"), (3, "In which town was the old stone bridge built first"),
             (4, "Trains leave the main station every hour on most days")]
    docs = [(k, f"Quiz number {k} {text} and so on") for k, text in items] + [(5, "Add 12 15 18 21 24 27 30 34 now"), (6, "Name the largest moon")]
    found = benchmark_matches(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.words) for r in found) == [(k, k, len(text.split())) for k, text in items]


def test_benchmark_values_that_became_equal_or_changed_once(spark):
    # made-up questions and documents
    apples = "a farmer puts {} apples and {} pears into the same old basket before the market opens"
    copied = "then all of the children walk slowly back along the river to their small school in the village"
    items = [(1, apples.format(3, 5)), (2, f"at first 7 birds sit here and 7 more come {copied}"),
             (3, "we saw 7 birds sit here and then 7 more birds came by")]
    docs = [(1, apples.format(4, 4)), (2, f"at first 7 birds sit here and 9 more come {copied}"),
            (3, "we saw 8 birds sit here and then 9 more birds came by")]
    found = benchmark_matches(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2)]


def test_split_by_checksum(spark):
    from gearwise.llm.words import remainder
    rows = spark.range(50).select("id", remainder(F.col("id"), 5).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 5 for r in rows)
