"""Conversations, vectors, archive records and the corpus pipeline, mostly on rows made up for the tests."""

import gzip
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from gearwise.llm.neighbours import nearest_neighbours
from gearwise.llm.preferences import format_preferences
from gearwise.llm.warc import derive_records, digest, write_warc


def test_preferences_share_their_first_turns(spark):
    # made-up chats
    turns = [("p", side, k, role, text) for side, last in (("chosen", "yes"), ("rejected", "no"))
             for k, (role, text) in enumerate([("user", "hi"), ("assistant", "hello"), ("user", "ok?"), ("assistant", last)])]
    turns += [turns[0], ("same", "chosen", 0, "user", None), ("same", "rejected", 0, "user", ""),
              ("half", "chosen", 0, "user", "x"), (None, "chosen", 0, "user", "x"), ("half", "other", 0, "user", "x")]
    frame = spark.createDataFrame(turns, "conv_id string, side string, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_preferences(frame).collect()}
    assert set(rows) == {"p", "same", "half"}
    r = rows["p"]
    assert r.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nok?<|end|>\n" and r.prompt_turns == 3
    assert r.chosen == "<|assistant|>\nyes<|end|>\n" and r.rejected == "<|assistant|>\nno<|end|>\n"
    assert [r.chosen[s.start:s.start + s.length] for s in r.chosen_spans] == ["yes"]
    assert [r.rejected[s.start:s.start + s.length] for s in r.rejected_spans] == ["no"]
    assert (rows["same"].prompt_turns, rows["same"].chosen, rows["same"].rejected) == (1, "", "")
    assert rows["half"].rejected is None and rows["half"].prompt == "" and rows["half"].chosen
    assert format_preferences(frame.limit(0)).count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(1500, 16))
    x[40:90] = x[40]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x.astype(np.float32))]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).collect()
    x = np.array([v for _, v in rows])
    hits = 0
    for q in range(0, 1500, 20):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        scores = x @ x[q]
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]])
        want = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != q][:10]
        hits += len({r.vec_id for r in mine} & set(want))
        if 40 <= q < 90:
            assert [r.vec_id for r in mine if 40 <= r.vec_id < 90] == [i for i in want if 40 <= i < 90]
    assert hits / 750 >= 0.9 and len(found) == 750
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_neighbours_of_very_uneven_lengths(spark):
    draw = np.random.default_rng(6)
    x = draw.normal(size=(1500, 16)) * np.exp(draw.normal(size=(1500, 1)))
    x[7] *= 1e4
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), k=10).collect()
    assert len(found) == 1500
    want = {(q, i) for q in range(0, 1500, 10) for i in [i for i in np.argsort(-(x @ x[q])) if i != q][:10]}
    assert len({(r.query_id, r.vec_id) for r in found} & want) / 1500 >= 0.9


def test_archive_records_link_to_their_source(spark, tmp_path):
    # made-up responses
    page = "<html><body><p>café &amp; bar</p><p>two</p></body></html>".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nX-Id: 7\r\n\r\n" + page
    frame = spark.createDataFrame([("<urn:uuid:1>", "http://a", "2025-01-01T00:00:00Z", bytearray(http)), (None, None, None, None)],
                                  "record_id string, target_uri string, date string, payload binary")
    records = derive_records(frame)
    rows = {r.type: r for r in records.where("refers_to is not null").collect()}
    assert set(rows) == {"metadata", "conversion"} and rows["conversion"].content == "café & bar\ntwo"
    assert all(r.refers_to == "<urn:uuid:1>" and r.source_digest == digest(page) for r in rows.values())
    assert "http-header-X-Id: 7\r\n" in rows["metadata"].content
    assert records.where("refers_to is null").count() == 2
    write_warc(records.where("refers_to is not null").coalesce(1), str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("*.gz"))
    for _ in range(2):
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and digest(rest[:size]).encode() in head
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
    assert not data


def test_dropping_documents_leaves_texts_in_place(spark, monkeypatch):
    docs = spark.range(40).selectExpr("id as doc_id", "'made up' as text")
    gone = spark.createDataFrame([(3,), (3,), (None,), (99,)], "doc_id long")
    left = corpus_pipeline.without(docs, gone)
    assert sorted(row.doc_id for row in left.collect()) == [i for i in range(40) if i != 3]
    assert "BroadcastHashJoin" in left._jdf.queryExecution().toString()
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_IDS", 1)
    assert corpus_pipeline.without(docs, gone).count() == 39


def test_pipeline_hands_few_texts_at_once_to_python(spark, odd_dir, monkeypatch):
    def sizes(spark, docs, folder):
        rows = spark.range(3000, numPartitions=1)
        return rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches), "rows long")

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    found = [row.rows for row in corpus_pipeline.run(spark, odd_dir).collect()]
    assert sum(found) == 3000 and max(found) <= 500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("mine"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir).checkpoint()
        assert kept.columns == docs.columns and 0.75 * docs.count() < kept.count() <= docs.count()
        docs = kept
    assert docs.count() < before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).agg(F.countDistinct("doc_id")).first()[0] == docs.select(
        "doc_id").where("doc_id is not null").distinct().count()
