import zlib

from acervo.llm.sharding import assign_shards


def test_growth_takes_rows_only_into_the_new_shard_and_slots_have_no_gaps(spark):
    rows = [(i, f"é{i % 7}", i) for i in range(3000)] + [(None, None, 0)] * 40 + [(5, "again", 1)] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = assign_shards(docs, [1.0] * 16).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 16) for r in got)
    assert all(r.size == len((r_text := "" if r.doc_id is None else f"é{r.doc_id % 7}").encode()) + 1 and r.text_crc32 == zlib.crc32(r_text.encode()) for r in got if r.doc_id != 5)
    assert len({r.shard for r in got if r.doc_id == 5}) == 1
    for shard in range(16):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 100
    assert assign_shards(docs.limit(0), [1.0] * 4).count() == 0


def test_shares_follow_weights(spark):
    docs = spark.createDataFrame([(i, "") for i in range(8000)], "doc_id long, text string")
    counts = {r.shard: r["count"] for r in assign_shards(docs, [1.0, 3.0, 0.0]).groupBy("shard").count().collect()}
    assert set(counts) == {0, 1} and 2.7 < counts[1] / counts[0] < 3.3
