"""Archives written and read again, and damaged on purpose. All pages are made up for the tests."""

import random

import pytest
import zstandard

from gatelog.llm import warc

DATE = "2025-09-01T00:00:00Z"


def page(r):
    return ("<html><head><title>Portal</title></head><body>" + " ".join(f"<p>word{r.randrange(900)}</p>" for _ in range(r.randrange(60))) + "é</body></html>").encode()


@pytest.fixture(scope="module")
def records():
    r = random.Random(1)
    return [warc.encoded_record(f"urn:page:{i}", "http://example.com/", page(r), None, DATE) for i in range(300)]


def test_an_archive_begins_with_its_dictionary(records):
    data = b"".join(warc.archive(records))
    assert data[:4] == warc.DICTIONARY and len(list(warc.frames(memoryview(data)))) == 301
    found = list(warc.records_of(memoryview(data)))
    assert [f["record_id"] for f in found] == [f"urn:page:{i}" for i in range(300)] and not any(f["problem"] for f in found)
    assert [f["payload"] for f in found] == [r.split(b"\r\n\r\n", 2)[2][:-4] for r in records]
    size = int.from_bytes(data[4:8], "little")
    packed = zstandard.ZstdCompressor().compress(data[8:8 + size])
    again = warc.DICTIONARY + len(packed).to_bytes(4, "little") + packed + data[8 + size:]
    assert list(warc.records_of(memoryview(again))) == found
    without = list(warc.archive(records[:1]))
    assert len(without) == 1 and next(warc.records_of(memoryview(without[0])))["problem"] is None


def test_damage_is_reported_and_the_rest_is_read(records):
    frames = list(warc.archive(records[:100]))
    frames[10] = frames[10][:-9] + bytes(9)
    frames[20] = b"no frame"
    data = b"".join(frames)[:-7]
    found = list(warc.records_of(memoryview(data)))
    assert {n: f["problem"] for n, f in enumerate(found) if f["problem"]} == {
        9: "no valid Zstandard frame", 19: "no valid Zstandard frame", 99: "cut off"}
    assert [f["record_id"] for f in found[20:99]] == [f"urn:page:{i}" for i in range(20, 99)]


def test_headers_and_lengths_are_checked():
    sound = warc.encoded_record("urn:a", "http://a.b/ c\r\nX: y", b"text", None, DATE)
    assert warc.decoded_record(sound) == {
        "type": "response", "record_id": "urn:a", "uri": "http://a.b/%20c%0D%0AX:%20y", "date": DATE, "refers_to": None, "payload_bytes": 4,
        "payload_digest": warc.base32_sha1(b"text"), "payload": b"text", "problem": None}
    for old, new, problem in ((b"WARC/1.1", b"WARC/2", "no WARC header"), (b"WARC-Date", b"Date", "no warc-date"), (b"text\r\n", b"tex\r\n", "wrong content-length"),
                              (b"\r\n\r\ntext", b"\r\n\r\ntexT", "wrong warc-block-digest"), (b"WARC-Record-ID: <urn:a>", b"WARC-Record-ID:", "no warc-record-id")):
        assert old in sound and warc.decoded_record(sound.replace(old, new))["problem"] == problem


def test_pages_survive_the_round_trip(spark, tmp_path):
    r = random.Random(2)
    texts = [page(r).decode() for _ in range(40)] + [None, "", "long " * 400_000]
    rows = [(i, r.choice([None, "http://example.com/é\n"]), texts[i % 43] if r.random() < 0.7 else r.choice(texts[:3])) for i in range(200)]
    rows += [rows[5], (None, None, texts[0])]
    spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'own' as payload", "1 as first_copy").write.parquet(f"{tmp_path}/pages.parquet")
    for least in (0, 700):
        expected = []
        for page_id, _, html in rows:
            data = (html or "").encode()
            first = min((i for i, _, h in rows if (h or "") == (html or "") and i is not None and page_id is not None and len(data) >= least), default=page_id)
            expected.append((page_id, len(data), warc.base32_sha1(data), *(("response", None) if first == page_id else ("revisit", first)), None))
        assert sorted(map(tuple, warc.archived_pages(spark, str(tmp_path), least).collect()), key=str) == sorted(expected, key=str)


def test_payloads_come_back_and_empty_tables_stay_empty(spark, tmp_path):
    data = [(f"urn:{i}", bytes(random.Random(i).randbytes(i * 50))) for i in range(90)]
    records = spark.createDataFrame(data, "record_id string, payload binary").selectExpr("*", "cast(null as string) as uri", "cast(null as string) as refers_to", "1 as frames")
    warc.write_archives(records, f"{tmp_path}/archives")
    found = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    assert sorted((f.record_id, bytes(f.payload)) for f in found) == sorted(data) and not any(f.problem for f in found)
    warc.write_archives(records.limit(0), f"{tmp_path}/empty")
    assert warc.read_archives(spark, f"{tmp_path}/empty").count() == 0
