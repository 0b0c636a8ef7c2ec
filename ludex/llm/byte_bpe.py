"""Byte-level BPE encoding and decoding, with merges picked from a bitmap rank queue.

Each merge rank has a bucket of positions in a linked list of parts; a two-level bitmap
marks the buckets that hold any.  Finding the first set bit gives the next merge, entries
whose pair has changed meanwhile are skipped, and each merge touches only its neighbours.
So a piece of n bytes takes about n steps, also where it is megabytes without a space.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import sys
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ludex.llm.pretokens import pieces, runs
from ludex.llm.token_counts import vocabulary_path

RANKS = "byte_bpe_multi_50k.tiktoken"
LEAF = 10  # bits of a rank that the lower bitmap level tells apart
LOW = (1 << LEAF) - 1
AT_ONCE = 5_000  # pieces merged in one list
ROOM = 64 << 20  # bytes for runs and pieces whose ids are kept for the texts that follow
ENTRY = 250  # bytes of such an entry besides its letters and ids
LONG = 200  # letters from which a run is not kept
TEXT_AT_ONCE = 1 << 20  # bytes of text encoded together


class RankQueueEncoder:
    """Encodes and decodes by a file of mergeable ranks (base64 token and rank on each line)."""

    def __init__(self, path: str, room: int = ROOM):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.strings = {rank: token for token, rank in self.ranks.items()}
        single = [bytes([i]) for i in range(256)]
        self.of_byte = np.array([self.ranks[a] for a in single], np.int32)
        self.of_two = np.array([self.ranks.get(a + b, -1) for a in single for b in single])
        # Ids as the bytes of 32-bit numbers, which take less room and join fast.
        self.known: dict[str, bytes] = {}
        self.most = self.room = room

    def merge(self, items: list[bytes]) -> list[bytes]:
        """The ids of each piece: always the lowest rank first, the leftmost of equal ones.

        All pieces lie in one linked list, with borders that no merge crosses.
        """
        rank_of, data = self.ranks.get, b"".join(items)
        starts = np.cumsum([0, *map(len, items)])
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        border = bytearray(len(data) + 1)
        np.frombuffer(border, np.uint8)[starts] = 1
        after, before = list(range(1, len(data) + 2)), list(range(-1, len(data)))
        token, alive = array("i", self.of_byte[codes].tobytes()), bytearray(b"\1") * len(data)
        # The rank of the part at each position joined with the next part, or -1.
        first = np.append(self.of_two[codes[:-1] << 8 | codes[1:]], -1)
        first[starts[1:] - 1] = -1
        pair, order = first.tolist(), np.argsort(first, kind="stable")
        ranks, at = np.unique(first[order], return_index=True)
        # A bucket is a heap, as positions in order are.
        buckets = {r: found.tolist() for r, found in zip(ranks.tolist(), np.split(order, at[1:])) if r >= 0}
        leaves, top = [0] * ((len(self.strings) >> LEAF) + 1), 0
        for rank in buckets:
            leaves[rank >> LEAF] |= 1 << (rank & LOW)
            top |= 1 << (rank >> LEAF)
        while top:
            high = (top & -top).bit_length() - 1
            rank = least = high << LEAF | (leaves[high] & -leaves[high]).bit_length() - 1
            bucket = buckets[rank]
            while bucket and least == rank:
                start = heappop(bucket)
                if pair[start] != rank:
                    continue  # stale: one of the two parts has been merged since
                middle = after[start]
                end = after[start] = after[middle]
                before[end], token[start], alive[middle], pair[middle] = start, rank, 0, -1
                # Nothing is joined over a border: up to 0 there are no bytes, which have no rank.
                for left, right in ((start, 0 if border[end] else after[end]), (before[start], 0 if border[start] else end)):
                    new = pair[left] = rank_of(data[left:right], -1)
                    if new in buckets:
                        heappush(buckets[new], left)
                    elif new >= 0:
                        buckets[new] = [left]
                        leaves[new >> LEAF] |= 1 << (new & LOW)
                        top |= 1 << (new >> LEAF)
                    if 0 <= new < least:
                        least = new
            if not bucket:
                del buckets[rank]
                leaves[high] ^= 1 << (rank & LOW)
                if not leaves[high]:
                    top ^= 1 << high
        left = np.frombuffer(alive, bool)
        ids = np.frombuffer(token, np.int32)[left].tobytes()
        ends = 4 * np.append(0, np.cumsum(left))[starts]
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def learn(self, new: set[str]) -> None:
        """Encodes runs that were not seen before."""
        split = {run: pieces(run) for run in new}
        unknown = []
        for piece in set(chain.from_iterable(split.values())).difference(self.known):
            whole = self.ranks.get(piece.encode("utf-8", "replace"))
            if whole is None:
                unknown.append(piece)
            else:
                self.known[piece] = whole.to_bytes(4, sys.byteorder)
        for i in range(0, len(unknown), AT_ONCE):
            part = unknown[i : i + AT_ONCE]
            self.known.update(zip(part, self.merge([p.encode("utf-8", "replace") for p in part])))
        for run, parts in split.items():
            if len(parts) > 1:
                self.known[run] = b"".join(map(self.known.__getitem__, parts))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text, without special tokens."""
        split = [runs(text or "") for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        before = len(self.known)
        self.learn(new)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in split]
        # What stays known is bounded by its bytes; results don't depend on it.
        for run in new:
            if len(run) > LONG:
                for part in {run, *pieces(run)}:
                    self.known.pop(part, None)
        self.room -= ENTRY * (len(self.known) - before)
        if self.room < 0:
            # Common words turn up early, so the older half stays.
            self.known = dict(islice(self.known.items(), len(self.known) // 2))
            self.room = self.most - ENTRY * len(self.known)
        return ids

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.strings.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def encoder(path: str, room: int = ROOM) -> RankQueueEncoder:
    """The encoder for a rank file, loaded once in each Python process."""
    return RankQueueEncoder(path, room)


def slices(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``TEXT_AT_ONCE`` bytes of text, so that what is made of
    very long texts never piles up."""
    sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_AT_ONCE, prepend=-1))
    for start, end in pairwise([*starts.tolist(), part.num_rows]):
        yield part.slice(start, end - start)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The documents with their text's token ids as ``token_ids`` (array<int>; null text: empty).

    All other columns stay; a column already named ``token_ids`` is replaced.
    """
    path = path or vocabulary_path(RANKS)
    docs = docs.drop("token_ids")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(path).encode
        for rows in chain.from_iterable(map(slices, parts)):
            ids = of(rows.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "token_ids"])

    kept = [StructField(f.name, f.dataType) for f in docs.schema]
    return docs.mapInArrow(batches, StructType([*kept, StructField("token_ids", ArrayType(IntegerType()))]))


def decode(ids: Column, path: str | None = None) -> Column:
    """The binary string that token ids stand for (null: empty)."""
    path = path or vocabulary_path(RANKS)

    @F.arrow_udf("binary")
    def strings(lists: pa.Array) -> pa.Array:
        of, flat, ends = encoder(path).decode, lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        return pa.array([of(flat[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends)], pa.binary())

    return strings(F.coalesce(ids, F.array().cast("array<int>")))


def encode_round_trip(docs: DataFrame, path: str | None = None, room: int = ROOM) -> DataFrame:
    """Per document: token count, a digest of its ids, and a digest of the ids decoded again.

    Equal digests of text and decoded ids prove that nothing was lost.  Null texts count
    as empty; repeated rows stay repeated.  Ids are encoded and decoded in one pass and
    never leave the task.  More ``room`` for known pieces saves time where words are many.
    """
    path = path or vocabulary_path(RANKS)
    docs = docs.select("doc_id", "text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path, room)
        for rows in chain.from_iterable(map(slices, parts)):
            counts, digests = [], []
            for ids in own.encode(rows.column("text").to_pylist()):
                ids = ids.tolist()
                written = ",".join(map(str, ids)).encode(), own.decode(ids)
                counts.append(len(ids))
                digests.append([hashlib.sha256(data).hexdigest() for data in written])
            columns = [rows.column("doc_id"), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in zip(*digests))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kinds = StructType([StructField("doc_id", docs.schema["doc_id"].dataType)])
    kinds = kinds.add("n_tokens", "long").add("ids_sha256", StringType()).add("decoded_sha256", StringType())
    return docs.mapInArrow(batches, kinds)
