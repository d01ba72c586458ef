"""Repair of conversations and balanced shards, against brute force on rows made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from gearwise.llm.conversations import CheapestEdits, repair_conversations, repair_report
from gearwise.llm.sharding import balanced_shards, write_shards

SOUND = re.compile(r"(s?(ua)+)?")


def every_edit(turns, cost=0, audit="", roles="", inserted=0):
    """Each way to edit the turns, as (cost, audit) where the roles come out sound."""
    if not turns and SOUND.fullmatch(roles):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from every_edit(turns, cost + 5, audit + "I", roles + role, inserted + 1)
    if turns:
        (initial, fault), rest = turns[0], turns[1:]
        yield from every_edit(rest, cost + 2, audit + "D", roles)
        if fault not in ("blank", "duplicate"):
            left_in = 5 if fault == "truncated" else 0
            yield from every_edit(rest, cost + left_in, audit + "K", roles + initial)
            for role in "ua":
                yield from every_edit(rest, cost + 1 + left_in, audit + "R", roles + role)


def searched(turns):
    search, audit = CheapestEdits(), ""
    for turn in turns:
        audit += search.read(*turn)
    return audit + search.finish()


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(60):
        turns = [(draw.choice("ssuuaat"), draw.choice((None, None, None, "truncated", "blank", "duplicate")))
                 for _ in range(draw.randrange(5))]
        assert searched(turns) == min(every_edit(turns))[1], turns


def cheapest_by_whole_strings(turns):
    """The same search without a tree: the whole audit of every place is kept."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}
    for initial, fault in turns:
        options = []
        for last, (cost, audit) in best.items():
            options.append((last, cost + 2, audit + "D"))
            if fault in ("blank", "duplicate"):
                continue
            left_in = 5 if fault == "truncated" else 0
            for times in range(3):
                if initial in follow[last]:
                    options.append((initial, cost + left_in, audit + "K"))
                following = "a" if last == "u" else "u"
                options.append((following, cost + 1 + left_in, audit + "R"))
                last, cost, audit = following, cost + 5, audit + "I"
        best = {}
        for last, *option in options:
            best[last] = min(best.get(last, (float("inf"),)), tuple(option))
    ends = {"": "", "a": "", "u": "I", "s": "II"}
    return min((cost + 5 * len(ends[last]), audit + ends[last]) for last, (cost, audit) in best.items())[1]


def test_long_ties_and_long_runs_of_deletions():
    draw = random.Random(8)
    for length in (40, 400):
        for letters in ("ua", "t", "tu", "sssua", "u"):
            turns = [(draw.choice(letters), draw.choice((None, None, "truncated", "duplicate"))) for _ in range(length)]
            assert searched(turns) == cheapest_by_whole_strings(turns)
    assert searched([("t", None)] * 5000) == "R" * 5000
    assert searched([("u", None), *[("u", "duplicate")] * 100_000, ("a", None)]) == "K" + "D" * 100_000 + "K"


def test_certain_edits_leave_the_tree():
    search, sent = CheapestEdits(), ""
    for _ in range(500):
        for initial in "ua":
            sent += search.read(initial, None)
            assert len(sent) and len(search.leaves) <= 4 or len(sent) == 0
    assert len(sent) > 990


def test_repaired_turns_and_report(spark):
    # made-up chats
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"),
             (1, 6, "user", "More?"), (1, 7, "assistant", "\t \n"), (1, 8, "assistant", "Sure."),
             (2, 0, "user", "Hi"), (3, None, None, None), (3, 4, "narrator", "So."), (None, 0, "user", "Alone.")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, edit string")
    edits = repair_conversations(frame)
    report = {r.conv_id: r for r in repair_report(edits).collect()}
    r = report[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (3, 1, 1, 0, 2, 4, "KKKDKDK")
    whole = "system:Be kind.\nuser:Hi.\nassistant:Hello!\nuser:More?\nassistant:Sure."
    assert r.repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (report[2].truncated, report[2].cost, report[2].audit) == (1, 2, "D")
    assert (report[3].gaps, report[3].blank, report[3].illegal, report[3].audit) == (0, 1, 1, "DD")
    assert report[None].audit == "D"
    kept = [(e.role, e.text) for e in edits.where("conv_id = 1 and role is not null").collect()]
    assert "\n".join(f"{role}:{text}" for role, text in kept) == whole
    assert repair_report(repair_conversations(frame.limit(0))).count() == 0


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_contiguous_and_balanced(spark, shards, tmp_path):
    draw = random.Random(3)
    sizes = [draw.choice((8, 9, 300, 5000)) for _ in range(900)]
    frame = spark.createDataFrame([(k, n, "x", 5) for k, n in enumerate(sizes)], "id long, n int, part string, shard int")
    sharded = balanced_shards(frame.repartition(5), shards, F.col("n"), ["id"])
    rows = sorted(sharded.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(900)) and {r.part for r in rows} == {"x"}
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(shards):
        mine = [r for r in rows if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r.n for r in mine) - sum(sizes) / shards) <= 5000
    write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(shards):
        assert spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).count() == sum(r.shard == shard for r in rows)


def test_shards_of_odd_tables(spark):
    frame = spark.createDataFrame([(None, None), (3, 5), (3, 5), (3, 5), (None, 0), (9, 10**12)], "id long, n long")
    rows = balanced_shards(frame, 3, F.col("n"), ["id", "n"]).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 0)]
    assert {r.shard for r in balanced_shards(frame.withColumn("n", F.lit(0)), 3, F.col("n"), ["id"]).collect()} == {0}
    assert balanced_shards(frame.limit(0), 3, F.col("n"), ["id"]).count() == 0
