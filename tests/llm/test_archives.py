import zstandard

from featurekit.llm import warc

SCHEMA = "page_id long, url string, html string, payload string"
LONG = "<p>é</p>" * 40
# made-up pages: equal payloads short and long, none at all, a repeated row, no id, a line end in a url
PAGES = [(5, "u5", LONG, "x"), (2, "u2", LONG, None), (9, None, LONG, None), (2, "u2", LONG, None),
         (1, "a\r\nb", "short", None), (3, "u3", "short", None), (4, "u4", None, None), (None, "u", LONG, None),
         (6, "u6", "<b>\r\n\r\n</b>" * 50, None)]


def test_archived_pages_round_trip(spark):
    index = warc.write_bundles(spark.createDataFrame(PAGES, SCHEMA), frame_size=400, bundle_size=200)
    rows = warc.read_bundles(index).collect()
    assert len(rows) == index.count() == len(PAGES)
    html = {p: h or "" for p, _, h, _ in PAGES}
    for r in rows:
        first = 2 if r.page_id in (5, 9) else None
        assert (r.refers_to, r.record_type) == (first, "revisit" if first else "response")
        assert r.payload_bytes == len(html[r.page_id].encode())
        assert r.payload == (None if first else html[r.page_id].encode())


def test_fields_that_the_format_requires():
    page = dict(page_id=2, url="u2", payload=b"x", payload_digest="d", payload_bytes=1, refers_to=None)
    heads = [warc.record_bytes(page, "2024-05-01T00:00:00Z").split(b"\r\n\r\n")[0].decode() for _ in range(2)]
    fields = [dict(line.split(": ", 1) for line in head.split("\r\n")[1:]) for head in heads]
    assert fields[0]["WARC-Date"] == "2024-05-01T00:00:00Z"
    assert {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= set(fields[0])
    assert fields[0]["WARC-Record-ID"] != fields[1]["WARC-Record-ID"]


def test_one_record_from_one_frame(spark):
    index = warc.write_bundles(spark.createDataFrame(PAGES, SCHEMA), frame_size=400)
    row = index.filter("page_id = 6").first()
    found = warc.read_record(row.file, row.frame_start, row.frame_bytes, row.offset, row.length)
    assert (found["page_id"], found["payload"]) == (6, b"<b>\r\n\r\n</b>" * 50)


def test_bundle_is_plain_zstandard_with_a_seek_table():
    frames = [(zstandard.compress(x), len(x)) for x in (b"one", b"two" * 99)]
    bundle = warc.seekable_bundle(frames)
    assert warc.frame_places(bundle) == [(0, len(frames[0][0])), (len(frames[0][0]), len(frames[1][0]))]
    with zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True) as reader:
        assert reader.read() == b"one" + b"two" * 99


def test_no_pages(spark):
    assert warc.read_bundles(warc.write_bundles(spark.createDataFrame([], SCHEMA))).count() == 0
