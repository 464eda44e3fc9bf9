"""Packing tokenised documents into training sequences of a fixed length.

Every document is tokenised, ended with a separator, and cut into pieces only
if it is longer than a sequence. Pieces that fill a sequence are done. The others
are dealt evenly over tasks in blocks of bounded size; each block is packed best-fit
first, and then improved by local search: documents move or swap between underfull
sequences whenever that raises the sum of squared fills, which empties the
least filled ones. A block leaves about one sequence partly filled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import WordTokenizer

#: Pieces packed together. More give fuller sequences, fewer less memory and more tasks.
BLOCK_PIECES = 10_000
#: Underfull sequences that the local search looks at when it places one document.
NEIGHBOURS = 64
SEPARATOR = b"\0\0\0\0"


class Bins:
    """Sequences of one block: documents by bin, and the bins that have room, by room."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.docs: list[list[int]] = []
        self.room: list[int] = []
        self.by_room: list[tuple[int, int]] = []
        self.used = 0
        for doc in sorted(range(len(sizes)), key=lambda d: -sizes[d]):
            place = bisect_left(self.by_room, (sizes[doc], -1))
            if place < len(self.by_room):
                self.put(self.by_room[place][1], [doc])
            else:
                self.docs.append([])
                self.room.append(capacity)
                self.by_room.append((capacity, len(self.docs) - 1))
                self.put(len(self.docs) - 1, [doc])

    def put(self, b: int, docs: list[int], out: tuple[int, ...] = ()) -> None:
        """Add documents to a bin and take others out."""
        if self.room[b]:
            del self.by_room[bisect_left(self.by_room, (self.room[b], b))]
        self.used -= bool(self.docs[b])
        self.docs[b] = [d for d in self.docs[b] if d not in out] + docs
        self.used += bool(self.docs[b])
        self.room[b] += sum(self.sizes[d] for d in out) - sum(self.sizes[d] for d in docs)
        if self.room[b]:
            insort(self.by_room, (self.room[b], b))

    def exchange(self, b: int) -> bool:
        """Move a document from bin ``b`` to another, or swap it for one or two smaller ones there.

        Only exchanges that raise the sum of squared fills count.
        """
        for doc in sorted(self.docs[b], key=lambda d: -self.sizes[d]):
            size = self.sizes[doc]
            place = bisect_left(self.by_room, (size, -1))
            if place < len(self.by_room):
                room, target = self.by_room[place]
                if target != b and room - size < self.room[b]:
                    self.put(target, [doc])
                    self.put(b, [], (doc,))
                    return True
            for room, target in self.by_room[max(0, place - NEIGHBOURS):place][::-1]:
                if target != b and room < self.room[b] and (back := self._smaller(target, size - room, size)):
                    self.put(target, [doc], back)
                    self.put(b, list(back), (doc,))
                    return True
        return False

    def _smaller(self, b: int, least: int, size: int) -> tuple[int, ...]:
        """One or two documents of bin ``b`` with at least ``least`` and under ``size`` tokens together."""
        held = sorted((self.sizes[d], d) for d in self.docs[b])
        one = bisect_left(held, (least, -1))
        if one < len(held) and held[one][0] < size:
            return (held[one][1],)
        for i, (first, doc) in enumerate(held):
            two = bisect_left(held, (least - first, -1), i + 1)
            if two < len(held) and first + held[two][0] < size:
                return doc, held[two][1]
        return ()

    def search(self) -> None:
        """Empty the least filled bins as far as exchanges allow."""
        fewest = -(-sum(self.sizes) // self.capacity)
        passed = 0
        while passed < len(self.by_room) and self.used > fewest:
            b = self.by_room[-1 - passed][1]
            while self.docs[b] and self.exchange(b):
                pass
            passed += 1


def pack(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence (numbered from 0) and the offset in it for each piece."""
    bins = Bins(sizes, capacity)
    bins.search()
    sequence, offset = [0] * len(sizes), [0] * len(sizes)
    for number, docs in enumerate(filter(None, bins.docs)):
        at = 0
        for doc in docs:
            sequence[doc], offset[doc] = number, at
            at += sizes[doc]
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The documents' tokens in pieces of at most ``capacity``.

    ``tokenizer`` is the JSON definition of a tokenizer as :class:`WordTokenizer`
    wants it. A document's tokens are followed by a 0; a null text counts as
    empty and gives just that. Columns: the id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids`` (binary, four bytes each, little-endian).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTokenizer.of(tokenizer)
        for batch in batches:
            rows, piece, start, ids = [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                tokens = known.ids(text.as_py() or b"") + SEPARATOR
                for number, first in enumerate(range(0, len(tokens), 4 * capacity)):
                    rows.append(row)
                    piece.append(number)
                    start.append(first // 4)
                    ids.append(tokens[first:first + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_column))


def pack_pieces(pieces: DataFrame, capacity: int, rows: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, of which there are about ``rows``.

    Only the column ``length`` is read; other columns are carried along. Rerunning
    a lost task gives the same sequences.
    """

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for table in _blocks(batches):
            sequence, offset = pack(table.column("length").to_pylist(), capacity)
            ids = pa.array(np.array(sequence, np.int64) + first)
            first += max(sequence) + 1
            yield from (table.append_column("sequence_id", ids)
                        .append_column("offset", pa.array(offset, pa.int64())).to_batches())

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return pieces.repartition(max(1, -(-rows // BLOCK_PIECES))).mapInArrow(assign, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 2 * BLOCK_PIECES:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The pieces of :func:`token_pieces` with the sequence each belongs to and its place there."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity, id_column, text_column), capacity, docs.count())
