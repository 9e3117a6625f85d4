import hashlib
import random

from marketlake.llm.archives import read_pages, write_pages


def test_round_trip(spark, tmp_path):
    random.seed(2)
    pages = ["É" * 700, "x" * 999, "y" * 1000, "", None, "\r\n\r\nWARC/1.1\r\n", "<p>" * 40_000]
    rows = [(i * 3, f"http://a.example/{i} \n?", random.choice(pages)) for i in range(200)] + [(None, None, None), (3, "u", "twice"), (3, "u", "twice")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS shard")
    folder = f"file://{tmp_path}/archive"
    manifest = write_pages(df, folder, shard_bytes=400_000, file_bytes=1_000)
    files = manifest.collect()
    assert len(files) > 3 and not list(tmp_path.glob("archive/*.tmp"))
    newest = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= 1000:
            newest[html] = max(page_id, newest.get(html, page_id))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        to = newest.get(html, page_id)
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if to == page_id else "revisit",
                         None if to == page_id else to, payload if to == page_id else None))
    read = read_pages(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert sorted(((*r[:5], r[5] and bytes(r[5]) if r[5] is None else bytes(r[5])) for r in read.collect()), key=str) == sorted(expected, key=str)
    content = {p.name: p.read_bytes() for p in tmp_path.glob("archive/*")}
    write_pages(df.repartition(5), f"file://{tmp_path}/again", shard_bytes=400_000, file_bytes=1_000)
    assert content == {p.name: p.read_bytes() for p in tmp_path.glob("again/*")}


def test_a_far_id_changes_no_other_shard(spark, tmp_path):
    pages = spark.range(2000).selectExpr("id AS page_id", "'u' AS url", "repeat(cast(id AS string), 100) AS html")
    far = spark.createDataFrame([(2 ** 60 + i, "u", "far") for i in range(2)] + [(-2 ** 62, "u", "x")], pages.schema)
    near = {(r.path[-19:], r.n_records) for r in write_pages(pages, f"file://{tmp_path}/near", shard_bytes=50_000).collect()}
    both = {(r.path[-19:], r.n_records) for r in write_pages(pages.union(far), f"file://{tmp_path}/far", shard_bytes=50_000).collect()}
    assert len(near) == len(both) > 10 and max(n for _, n in both) <= max(n for _, n in near) + 3


def test_no_pages(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_pages(write_pages(df, f"file://{tmp_path}/a"), f"file://{tmp_path}/a").count() == 0
