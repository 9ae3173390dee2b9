import gzip
import random

import pytest

from rivulet.llm.warc import archive_pages, base32_sha1, gzip_member, page_record, read_archives, read_records, write_archives

DATE = "2024-01-01T00:00:00Z"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string, kept bigint")


def expected(rows, least_bytes=0):
    """``page id: (bytes, digest, type, refers to)`` for pages with distinct ids."""
    payloads = {page_id: (html or "").encode() for page_id, html in rows}
    out = {}
    for page_id, payload in payloads.items():
        kept = max(i for i, p in payloads.items() if p == payload) if len(payload) >= least_bytes else page_id
        out[page_id] = (len(payload), base32_sha1(payload), "response" if kept == page_id else "revisit",
                        None if kept == page_id else kept)
    return out


def by_page(rows):
    number = lambda uri: int(uri.rpartition(":")[2]) if uri else None
    found = {number(r.record_id): (r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_archives_read_back_as_written(spark, tmp_path):
    texts = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "\0" * 70000, "<p>a</p>", "b", "b"]
    table = pages(spark, [(i, f"http://x/{i}\n", t, "d", 1) for i, t in enumerate(texts)])
    for least in (0, 5):
        path = str(tmp_path / f"archives-{least}")
        write_archives(table, path, least_bytes=least, records_per_file=2)
        rows = read_archives(spark, path).collect()
        assert by_page(rows) == expected(enumerate(texts), least)
        assert all(r.payload.decode() == (texts[int(r.record_id.rpartition(":")[2])] or "")
                   for r in rows if r.record_type == "response")
        for file in (tmp_path / f"archives-{least}").glob("part-*"):
            assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")


def test_null_and_repeated_ids_and_empty_tables(spark, tmp_path):
    rows = [(None, None, "same", None, None), (3, "u", "same", None, None), (3, "u", "same", None, None)]
    write_archives(pages(spark, rows), str(tmp_path / "odd"))
    found = read_archives(spark, str(tmp_path / "odd")).collect()
    assert sorted((r.record_id, r.record_type, r.refers_to or "") for r in found) == [
        ("urn:page:", "revisit", "urn:page:3"), *[("urn:page:3", "response", "")] * 2]
    write_archives(pages(spark, rows).limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_members_end_with_a_zero_byte():
    large = bytes(17 << 20)
    packed = gzip_member(large)
    assert packed[-1] == 0 and gzip.decompress(packed) == large


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_hits(packed):
    rng = random.Random(7)
    records = [page_record(i, "u", rng.randbytes(rng.randrange(20000)), None, DATE) for i in range(40)]
    if packed:
        records = [gzip_member(r) for r in records]
    starts = [sum(map(len, records[:i])) for i in range(41)]
    whole = b"".join(records)
    for _ in range(30):  # the archives are damaged on purpose
        data, hit = bytearray(whole), sorted(rng.sample(range(40), 4))
        for i in hit:
            at = rng.randrange(starts[i] + (10 if packed else 0), starts[i + 1])
            data[at] ^= 1 << rng.randrange(8)
        found = list(read_records(bytes(data)))
        assert [a for a, _, _ in found] == [0, *[b for _, b, _ in found[:-1]]] and found[-1][1] == len(data)
        good = {a for a, _, r in found if not isinstance(r, str)}
        assert {starts[i] for i in range(40)} - good <= {starts[i] for i in hit}
        assert good <= set(starts)


def test_cut_archives_and_bytes_between_records():
    a, b = (gzip_member(page_record(i, "u", b"text", None, DATE)) for i in (1, 2))
    plain = page_record(3, "u", b"text", None, DATE)
    data = b"junk" + a + b[:-9] + plain + b[:20] + a + plain[:-30]
    found = [(data[s:e], r if isinstance(r, str) else r.header["warc-record-id"]) for s, e, r in read_records(data)]
    assert [part for part, _ in found] == [b"junk", a, b[:-9], plain, b[:20], a, plain[:-30]]
    assert [what for _, what in found[1::2]] == ["<urn:page:1>", "<urn:page:3>", "<urn:page:1>"]
    assert list(read_records(b"")) == []


def test_whole_tables(spark, sf, odd):
    for folder in (sf, odd):
        rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        found = archive_pages(spark, folder).collect()
        assert len(found) == len(rows)
        if len({i for i, _ in rows}) == len(rows):
            assert {r.page_id: tuple(r)[1:] for r in found} == expected(rows)
