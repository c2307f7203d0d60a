from collections import defaultdict

from tablewright.llm import sharding


def test_every_shard_fits_unless_its_rows_are_equal(spark):
    rows = [(i, "x" * (i % 90), 0) for i in range(3000)] + [(7, "same " * 40, 0)] * 9 + [(None, None, 0), (None, "", 0)]
    rows += [(None, f"no id {i}", 0) for i in range(500)] + [(5000, "long " * 1000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Shard int")
    out, count = sharding.assign_shards(docs, 1500)
    assert out.columns == ["doc_id", "text", "shard", "n_bytes", "shard_bytes"]
    got, shards = out.collect(), defaultdict(list)
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(a), str(b)) for a, b, _ in rows)
    for r in got:
        assert r.n_bytes == len(r.text or "")
        shards[r.shard].append(r)
    names = sorted(shards)
    assert count == len(names)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no prefix holds another
    for name, own in shards.items():
        size = sum(r.n_bytes for r in own)
        assert {r.shard_bytes for r in own} == {size}
        assert size <= 1500 or len({(r.doc_id, r.text) for r in own if r.n_bytes}) == 1
    # A bucket is split only when it is too large, so its parent would not fit.
    parents = defaultdict(int)
    for name, own in shards.items():
        for cut in range(1, len(name)):
            parents[name[:cut]] += own[0].shard_bytes
    shortest = min(map(len, names))
    assert all(size > 1500 for name, size in parents.items() if len(name) >= shortest)
    assert sharding.assign_shards(docs.limit(0), 1500)[0].count() == 0


def test_written_shards_hold_every_document(spark, sf001, monkeypatch):
    monkeypatch.setattr(sharding.write_shards, "__defaults__", (200_000, "doc_id", "text"))
    got = sharding.sharded_documents(spark, sf001)
    assert got.count() == got.select("doc_id").distinct().count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert got.groupBy("shard").sum("n_bytes").where("`sum(n_bytes)` > 200000").count() == 0
    assert got.select("shard").distinct().count() > 8
