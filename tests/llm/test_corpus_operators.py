"""Sharding, mixing, archives, vector search and the pipeline, on small rows made up for the tests."""

import gzip
import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from statefold.llm import mixing, nearest_vectors, sharding, warc


def test_shards_fit_their_limit(spark):
    rng = random.Random(0)
    rows = [(i, "ä" * rng.randint(0, 300)) for i in range(2000)] + [(5000, "x" * 40_000), (5001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    out = sharding.with_shards(docs, 5_000).collect()
    assert sorted(r.doc_id for r in out) == sorted(i for i, _ in rows)
    shards = {}
    for r in out:
        shards.setdefault(r.shard, []).append(r)
    for bits, held in shards.items():
        size = sum(len((r.text or "").encode()) for r in held)
        assert {(r.shard_docs, r.shard_bytes) for r in held} == {(len(held), size)}
        assert size <= 5_000 or len(held) == 1
        # No shard begins with the name of another, and the two halves of a split do not fit together.
        assert not any(other != bits and other.startswith(bits) for other in shards)
        parent = sum(len((r.text or "").encode()) for r in out if r.shard.startswith(bits[:-1]))
        assert parent > 5_000
    assert {r.shard for r in sharding.with_shards(docs, 1 << 30).collect()} == {""}
    assert sharding.with_shards(docs.limit(0)).count() == 0


def test_repeated_ids_share_a_shard(spark):
    docs = spark.createDataFrame([(None, "x" * 100)] * 50 + [(1, "x" * 100)] * 50, "doc_id long, text string")
    out = sharding.with_shards(docs, 1_000).groupBy("doc_id").agg(F.countDistinct("shard").alias("n"), F.count("*").alias("rows"))
    assert {(r.doc_id, r.n, r.rows) for r in out.collect()} == {(None, 1, 50), (1, 1, 50)}


def test_written_shards_read_back(spark, tmp_path):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 100).alias("text"))
    sharding.write_shards(docs, str(tmp_path / "shards"), 2_000)
    assert spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").exceptAll(docs).count() == 0
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in (tmp_path / "shards").glob("shard=*"))


def targets_by_rounds(sizes):
    """Shares by weight; what a full source leaves over is shared again until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = 2 * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("group", [1_000, 3])
def test_mix_meets_its_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixing, "RANK_GROUP", group)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["b", "a", "é", "Z", None, "b", "b"])) for i in range(1500)]
    rows += [(2000 + i, "ten words of text that many documents have in common", "b") for i in range(300)]
    rows += [(3000, None, "a"), (3001, "", "empty"), (3002, "one", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mixed_copies(docs).collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets, source_of = targets_by_rounds(sizes), {i: s for i, _, s in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in out:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6
        assert r.taken == r.size * r.copies and r.copies in (0, 1, 2)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert {(r.doc_id, r.taken) for r in mixing.mixed_copies(docs.repartition(7)).collect()} == {(r.doc_id, r.taken) for r in out}
    assert mixing.mixed(docs).count() == sum(r.copies for r in out)
    assert mixing.mixed_copies(docs.limit(0)).count() == 0


def test_knapsack_closes_the_gap():
    rng = np.random.default_rng(0)
    for _ in range(50):
        sizes = np.unique(rng.integers(1, 400, 12))
        counts = rng.integers(1, 5, len(sizes))
        budget = int(rng.integers(0, (sizes * counts).sum() + 1))
        take = mixing.fit_lengths(sizes, counts, budget)
        sums = {0}
        for size, count in zip(sizes, counts):
            sums = {s + n * int(size) for s in sums for n in range(count + 1)}
        assert (take >= 0).all() and (take <= counts).all()
        assert (take * sizes).sum() == max(s for s in sums if s <= budget)


def pages():
    """Invented pages: odd ones, one with a record inside, and copies."""
    inner = "x" * 200 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, None, None), (2, "http://a/\r\nX: y", ""), (3, "http://b/é", inner), (4, "u", "é" * 60), (5, "v", "é" * 60)]
    return rows + [(6, "w", "short"), (7, "x", "short"), (8, "y", inner), (9, "z", "q" * 300_000)]


def test_archives_round_trip(spark, tmp_path):
    table = spark.createDataFrame(pages(), "page_id long, url string, html string")
    written = warc.write_archives(warc.with_revisits(table), str(tmp_path / "warc"))
    read = warc.read_archives(written, payloads=True).withColumn("page_id", warc.page_of("record_id"))
    found = {r.page_id: r for r in read.withColumn("first", warc.page_of("refers_to")).collect()}
    assert sum(r.records for r in written.collect()) == len(found) == 9
    for page_id, _, html in pages():
        data, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        first = {5: 4, 8: 3}.get(page_id)
        assert (r.record_type, r.first) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else data)
    assert warc.read_archives(warc.write_archives(warc.with_revisits(table.limit(0)), str(tmp_path / "none"))).count() == 0


def test_long_documents_fill_their_budget():
    for sizes, budget, reached in [((50_000, 60_000, 100_000), 100_000, 100_000), ((50_000, 60_000, 100_000), 112_000, 110_000), ((90_000,), 80_000, 0)]:
        take = mixing.fit_lengths(np.array(sizes), np.ones(len(sizes), int), budget)
        assert (take * sizes).sum() == reached


def test_mix_of_rows_without_or_with_repeated_ids(spark):
    rows = [(None if i % 2 else 7, "s" if i % 3 else None, "w " * (i % 20 + 1), 5) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    want = mixing.mixed_copies(docs).agg(F.sum("copies"), F.sum("taken")).first()
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert tuple(got.agg(F.count("*"), F.sum(mixing.n_words(F.col("text")))).first()) == tuple(want)


def test_damaged_archives_are_salvaged():
    rng = random.Random(0)
    bodies = [bytes(rng.choices(b"abc \r\n", k=rng.randint(0, 900))) for _ in range(30)]
    members = [warc.page_record(i, "u", b, hashlib.sha256(b).hexdigest(), None) for i, b in enumerate(bodies)]
    plain = [zlib.decompress(m, 31) for m in members]
    for parts in (members, plain, [m if i % 2 else p for i, (m, p) in enumerate(zip(members, plain))]):
        # Deliberately damaged: one byte changed, one record cut short, and bytes that belong to no record.
        broken = list(parts)
        broken[3] = broken[3][:-7] + bytes([broken[3][-7] ^ 0x55]) + broken[3][-6:]
        broken[9] = broken[9][: len(broken[9]) // 2]
        broken[20] = broken[20] + b"\x1f\x8b\x08 no record WARC/1.1\r\n"
        data = b"".join(broken)
        found = list(warc.read_archive(data))
        records = [f for f in found if isinstance(f, warc.Record)]
        ids = [int(r.headers["warc-record-id"].split(":")[-1].rstrip(">")) for r in records]
        # What unpacks before the damage is kept, if its digest is right.
        assert ids == [i for i in range(30) if i not in (3, 9) or i in ids]
        assert all(r.payload == bodies[i] for i, r in zip(ids, records))
        covered = sorted({(f.offset, f.size) for f in found})
        assert covered[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(covered, covered[1:]))
        assert sum(covered[-1]) == len(data)


def test_records_within_damaged_members():
    bodies = [f"made-up page {i} ".encode() * 40 for i in range(6)]
    plain = [zlib.decompress(warc.page_record(i, "u" * (2_000_000 * (i == 1)), b, hashlib.sha256(b).hexdigest(), None), 31) for i, b in enumerate(bodies)]

    def read(data):
        found = list(warc.read_archive(data))
        ids = [int(r.headers["warc-record-id"].split(":")[-1].rstrip(">")) for r in found if isinstance(r, warc.Record)]
        return ids, any(isinstance(f, warc.Gap) for f in found)

    # One member with all records: whole, with a wrong record, without its last bytes, cut in the middle.
    pack = lambda parts: gzip.compress(b"".join(parts))
    bad = plain[2].replace(b"made-up page 2", b"other page 2", 1)
    whole = pack(plain)
    assert read(whole) == ([0, 1, 2, 3, 4, 5], False)
    assert read(pack([*plain[:2], bad, *plain[3:]])) == ([0, 1, 3, 4, 5], True)
    assert read(whole[:-4]) == ([0, 1, 2, 3, 4, 5], True)
    noise = [p + random.Random(i).randbytes(3000) for i, p in enumerate(plain)]
    ids, lost = read(pack(noise)[: len(pack(noise)) // 2] + pack(plain[4:]))
    assert lost and ids[0] == 0 and ids[-2:] == [4, 5] and len(ids) < 8


def test_missing_records_are_an_error(spark, tmp_path):
    pages = warc.with_revisits(spark.createDataFrame([(1, "u", "x"), (2, "v" * 1_500_000, "y")], "page_id long, url string, html string"))
    written = warc.write_archives(pages, str(tmp_path / "w"))
    assert warc.read_archives(written).count() == 2
    with pytest.raises(Exception, match="valid records instead of"):
        warc.read_archives(written.withColumn("records", F.col("records") + 1)).count()


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "PAGE_ROWS", 16)
    monkeypatch.setattr(nearest_vectors, "TREE_ROWS", 300)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 8))
    vectors = (centers[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.1).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1050, [1.0]), (1051, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors.top_matches(table, table.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(vectors.astype(float) * 256).astype(np.int64)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_tree_search_skips_pages():
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(50, 16)) * 300
    vectors = (centers[rng.integers(0, 50, 20_000)] + rng.normal(size=(20_000, 16)) * 5).astype(np.int64)
    tree = nearest_vectors.MTree.of(np.arange(20_000), vectors)
    looked_at = []

    class Watched(np.ndarray):
        def __matmul__(self, other):
            looked_at.append(len(self))
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Watched)
    best = tree.search(0, vectors[0], 5)
    assert best[0][0] == np.delete(vectors @ vectors[0], 0).max() and sum(looked_at) < 6_000
