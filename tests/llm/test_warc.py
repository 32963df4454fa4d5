"""Archives: the exact round trip, equal files on every run, rolling by size, and damage."""

import gzip
import hashlib
import os

import pytest

from clickpath.llm import warc

BIG, OTHER = "<p>Ünï" * 300, "x" * 1000
PAGES = [
    (1, "http://a.example/1", BIG), (2, None, None), (3, "http://a.example/ü b\r\nX: y", BIG), (4, "u", "x" * 999), (5, "u", "x" * 999),
    (6, "u", OTHER), (7, "u", BIG), (8, "u", OTHER), (9, "u", ""), (10, "u", "\r\n\r\nWARC/1.1\r\n" * 9), (-5, "u", "z" * 3_000_000), (None, "u", BIG),
]
SCHEMA = "page_id long, url string, html string, payload string, shard int"


def table(spark, rows=PAGES, parts=4):
    return spark.createDataFrame([(*r, "p", 3) for r in rows], SCHEMA).repartition(parts)


def expected(rows):
    """What the archive must say of every page, found by comparing all pages."""
    found = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [i for i, _, other in rows if i is not None and (other or "").encode() == payload]
        target = max(same) if len(payload) >= 1000 and page_id is not None and max(same) != page_id else None
        found.add((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if target is None else "revisit", target))
    return found


def files(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in sorted(os.listdir(folder)) if name.endswith(".warc.gz")}


def test_round_trip(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "a")
    manifest = warc.write_archives(table(spark), folder)
    rows = warc.read_archives(spark, folder).collect()
    assert {tuple(r[:5]) for r in rows} == expected(PAGES) and len(rows) == len(PAGES)
    assert manifest.agg({"records": "sum"}).first()[0] == len(PAGES)
    assert not [name for name in os.listdir(folder) if name.startswith(".pages")]
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark), folder)


def test_same_files_however_the_table_is_spread(spark, scratch_dir):
    rows = [(i, "u", f"<p>{i % 50} {hashlib.sha512(str(i % 50).encode()).hexdigest() * 20}") for i in range(400)]
    made = []
    for parts in (1, 7):
        folder = os.path.join(scratch_dir, str(parts))
        warc.write_archives(table(spark, rows, parts), folder, file_bytes=8000, shard_bytes=200_000)
        made.append(files(folder))
        assert {tuple(r[:5]) for r in warc.read_archives(spark, folder, batch_rows=7).collect()} == expected(rows)
    assert made[0] == made[1] and len(made[0]) > 10
    shards = {name.split("-")[1] for name in made[0]}
    assert len(shards) > 3 and len(shards) < len(made[0])
    assert gzip.decompress(made[0][min(made[0])]).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_frequent_payloads_are_told_apart_from_rare_ones(spark):
    rows = [(i, "u", BIG if i < 1500 else f"{i // 2}" * 400) for i in range(3000)]
    keys = warc.payload_keys(table(spark, rows).selectExpr("page_id", "cast(html as binary) as payload"))
    found = {r.page_id: r.refers_to for r in warc.originals(keys).collect()}
    assert found == {i: 1499 if i < 1499 else i + 1 for i in range(3000) if i < 1499 or i > 1499 and i % 2 == 0}


def test_rows_that_repeat_a_page_id(spark, scratch_dir):
    rows = [(1, "u", BIG), (1, "u", OTHER), (1, "u", OTHER), (2, "u", BIG)]
    folder = os.path.join(scratch_dir, "repeated")
    warc.write_archives(table(spark, rows), folder)
    found = sorted((r.page_id, r.payload_bytes, r.record_type) for r in warc.read_archives(spark, folder).collect())
    assert found == [(1, 1000, "response"), (1, 1000, "response"), (1, len(BIG.encode()), "revisit"), (2, len(BIG.encode()), "response")]


def test_no_pages(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    assert warc.write_archives(table(spark, []), folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0


def test_damage_is_found():
    record = gzip.decompress(warc.page_record(1, "u", b"payload", None, "2020-01-01T00:00:00Z"))
    assert warc.read_record(record)[:2] == (1, 7)
    with pytest.raises(ValueError, match="damaged"):
        warc.read_record(record.replace(b"payload", b"pAyload"))
