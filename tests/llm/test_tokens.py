"""Token counts and byte-level BPE against the tokenizers' own libraries."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludex.llm import byte_bpe, token_counts
from ludex.llm.pretokens import PATTERN
from ludex.llm.token_counts import vocabulary_path

# Made-up fragments that meet all branches of the split pattern.
PARTS = ["a", "th", "ing", " ", "  ", "\n", "\n\n", "'re", "'s", "'", "'l", "!", "é", "12", "你好", "😀", "<|endoftext|>", "<|endof", "\t", "　", " the", "\x1c"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    mixed = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(300)]
    return ["", None, "ab" * 20_000, " " * 5_000, *mixed, *mixed[:5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i else None, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(vocabulary_path(token_counts.VOCABULARY))
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, 20).collect()}
    for i, text in enumerate(texts):
        expected = len(library.encode(text or "", add_special_tokens=False).ids)
        row = got[i or None]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), expected, expected > 20)


def test_counts_at_every_prefix(docs, texts):
    library = Tokenizer.from_file(vocabulary_path(token_counts.VOCABULARY))
    short = docs.where("length(text) < 60 and doc_id is not null")
    counted = short.withColumn("counts", token_counts.prefix_counts(F.col("text"))).withColumn("fits", token_counts.longest_within(F.col("counts"), 5))
    for row in counted.collect():
        expected = [len(library.encode(row.text[:i], add_special_tokens=False).ids) for i in range(len(row.text) + 1)]
        assert row.counts == expected
        assert row.fits == max(i for i, n in enumerate(expected) if n <= 5)


def test_encoding_equals_the_library_and_round_trips(docs, texts):
    own = byte_bpe.encoder(vocabulary_path(byte_bpe.RANKS))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    ids = {r.doc_id: r.token_ids for r in byte_bpe.encode(docs).collect()}
    digests = {r.doc_id: r for r in byte_bpe.encode_round_trip(docs).collect()}
    for i, text in enumerate(texts):
        expected = library.encode_ordinary(text or "")
        assert ids[i or None] == expected
        row = digests[i or None]
        assert row.n_tokens == len(expected)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_common_words_stay_known_when_room_is_made():
    path = vocabulary_path(byte_bpe.RANKS)
    small, large = byte_bpe.RankQueueEncoder(path, 100 * byte_bpe.ENTRY), byte_bpe.RankQueueEncoder(path)
    for start in range(0, 400, 40):
        text = "zqxj" + "".join(f" w{i}q" for i in range(start, start + 40))
        assert small.encode([text])[0].tolist() == large.encode([text])[0].tolist()
        assert "zqxj" in small.known and len(small.known) < 300


def test_empty_tables(docs):
    assert token_counts.count_tokens(docs.limit(0), 5).collect() == []
    assert byte_bpe.encode_round_trip(docs.limit(0)).collect() == []
