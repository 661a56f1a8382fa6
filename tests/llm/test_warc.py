import gzip
import hashlib

from pyspark.sql import functions as F

from bondflow.llm.files import file_system
from bondflow.llm.warc import read_archives, write_archives

LONG = "<p>héllo</p>" * 200
PAGES = [(1, "http://a.example.com/", LONG), (2, "http://b.example.com/\nX: y", LONG), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", LONG), (8, "u", "x" * 300_000), (None, "u", "no id")]


def pages(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, payload_digest int")


def test_round_trip_wherever_the_ranges_fall(spark, tmp_path):
    archives = write_archives(pages(spark, PAGES).coalesce(1), f"file://{tmp_path}")
    for split in (1 << 25, 1000, 97):
        rows = read_archives(archives, split_bytes=split).collect()
        assert len(rows) == len(PAGES)
        for r in rows:
            html = next(h for i, _, h in PAGES if i == r.page_id)
            raw = (html or "").encode()
            copy = r.page_id in (1, 2)
            assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 7) if copy else ("response", None))
            assert r.payload == (None if copy else raw)


def test_magic_bytes_inside_a_record_and_damage(spark, tmp_path):
    folder = f"file://{tmp_path}"
    write_archives(pages(spark, PAGES[2:4]).coalesce(1), folder)
    system, root = file_system(folder)
    (good,) = [p for p in tmp_path.iterdir() if p.suffix == ".gz"]
    first = good.read_bytes()
    # Made up for the test: a member that is no WARC record, a truncated one, then sound records again.
    data = gzip.compress(b"not a record") + first[:60] + first
    with system.open_output_stream(f"{root}/damaged.warc.gz", compression=None) as out:
        out.write(data)
    listed = spark.createDataFrame([(f"{folder}/damaged.warc.gz", len(data))], "path string, bytes bigint")
    for split in (1 << 20, 50):
        assert sorted(r.page_id for r in read_archives(listed, split).collect()) == [3, 4]


def test_no_pages(spark, tmp_path):
    archives = write_archives(pages(spark, []), f"file://{tmp_path}")
    assert read_archives(archives).select(F.count(F.lit(1))).first()[0] == 0
