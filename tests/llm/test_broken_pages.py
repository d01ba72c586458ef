"""Broken pages and unusual archived responses, all made up for the tests."""

import gzip
import time
import zlib

import pytest

from gearwise.llm.main_text import blocks
from gearwise.llm.preferences import format_preferences
from gearwise.llm.warc import decoded, split_response, unpacked


def texts(page):
    return [block.text for block in blocks(page)]


@pytest.mark.parametrize("part", ["<script", '<a "', "<a '<b \"", "<!", "<!--", "<div>", "</script ", "<", '<a class="', "<script>"])
def test_a_large_page_of_unclosed_markup_takes_seconds(part):
    # the time may only grow with the length; a slow machine needs some room
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    blocks(page)
    blocks(page + ">\"'>")
    assert time.process_time() - start < 10


def test_broken_markup_loses_no_text():
    assert texts('<p>one <a href="x>y">two</a></p><p>three') == ["one two", "three"]
    assert texts('<p>one</p><p class="open>two</p><p>three</p>') == ["one", "two", "three"]
    assert texts("a < b and c > d") == ["a < b and c > d"]
    assert texts("<p>kept<!-- gone <p>gone</p>") == ["kept"]
    assert texts("<SCRIPT>var a = '<p>';</script >text<style>x") == ["text"]
    assert texts("<div>" * 3000 + "deep") == ["deep"]
    assert texts("1 <b") == ["1 <b"]


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_bodies_behind_any_line_ends_charsets_and_codings(line_end):
    page = "<p>café</p>".encode()
    packed = gzip.compress(page)
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (packed[:7], packed[7:])) + b"0\r\n\r\n"
    plain_deflate = zlib.compressobj(wbits=-15)
    for fields, body in [([b"Content-Type: text/html; charset=idna"], page), ([b"Content-Type: text/html; charset=no-such"], page),
                         ([b"Content-Encoding: gzip"], packed), ([b"Content-Encoding: gzip", b"Transfer-Encoding: chunked"], chunks),
                         ([b"Content-Encoding: deflate"], zlib.compress(page)),
                         ([b"Content-Encoding: deflate"], plain_deflate.compress(page) + plain_deflate.flush()),
                         ([b"Content-Encoding: gzip", b"Transfer-Encoding: chunked"], page)]:
        status, headers, found = split_response(line_end.join([b"HTTP/1.1 200 OK", *fields, b"", body]))
        assert status == "HTTP/1.1 200 OK" and len(headers) == len(fields) and found == body
        assert texts(decoded(unpacked(found, headers), headers)) == ["café"]


def test_a_missing_side_without_ansi_mode(spark):
    # made-up chats
    frame = spark.createDataFrame([("p", "chosen", 0, "user", "x")], "conv_id string, side string, turn long, role string, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        row, = format_preferences(frame).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert row.conv_id == "p" and row.rejected is None
