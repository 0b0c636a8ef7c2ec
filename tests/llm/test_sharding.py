import zlib
from collections import defaultdict

import pytest

from ludex.llm import sharding


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_even_and_slots_gapless(spark, shards):
    # A third of the rows share one text; one text is long; some are null or empty.
    texts = ["hot text"] * 300 + [f"text {i} " * (i % 40) for i in range(600)] + [None, "", "long " * 300]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, "hot text", 1), (None, "x", 1)], "doc_id long, text string, size int")
    rows = sharding.assign_shards(docs, shards).collect()
    assert len(rows) == docs.count()
    held = defaultdict(list)
    for row in rows:
        if row.doc_id is not None:
            data = (texts[row.doc_id] or "").encode()
            assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        held[row.shard].append(row)
    assert sorted(held) == list(range(shards))
    for shard in held.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
    sizes = [sum(r.size for r in shard) for shard in held.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def test_equal_texts_share_a_shard_beside_a_hot_text(spark):
    texts = ["hot text"] * 2_000 + [f"text {i // 3}" for i in range(3_000)] + ["long " * 20]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    held = defaultdict(set)
    for row in sharding.assign_shards(docs, 7).collect():
        held[texts[row.doc_id]].add(row.shard)
    assert len(held.pop("hot text")) > 1
    assert {len(shards) for shards in held.values()} == {1}


def test_no_documents(spark):
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
