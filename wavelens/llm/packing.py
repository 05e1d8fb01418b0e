"""Packing documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from wavelens.llm.encoding import default_tokenizer, word_encoder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Pieces held at once while packing: enough lengths to fill nearly every sequence exactly.
POOL_PIECES = 50_000
# Texts whose pieces are handed on at once.
TEXTS_TOGETHER = 1000


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, with_ids: bool = False) -> DataFrame:
    """Documents as ids, cut into pieces of ``capacity`` and a shorter last one.

    Every document ends with ``end_id``, so a null or empty text is one piece of length 1.  Columns:
    the id, ``start``, ``length``, ``ids_crc32`` (of the piece's little-endian 32-bit ids),
    ``doc_tokens`` and, if wanted, those ``ids``.  Repeated rows are documents of their own.
    """
    path = tokenizer or default_tokenizer()
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
              + ", ids binary" * with_ids)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path).encode
        for batch in (b.slice(at, TEXTS_TOGETHER) for b in batches for at in range(0, b.num_rows, TEXTS_TOGETHER)):
            rows, starts, lengths, sums, totals, kept = [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                ids = encode(value.as_py()) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
                    if with_ids:
                        kept.append(piece)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)),
                 *([pa.array(kept, pa.binary())] if with_ids else [])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids])

    return docs.select(F.col(id_col), F.col(text)).mapInArrow(pieces, schema)


class LengthPool:
    """Pieces by length, taken out in sets whose lengths add up to a capacity as nearly as possible."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.pieces: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.present = 0  # bit n: there are pieces of length n
        self.size = 0

    def add(self, length: int, piece: int) -> None:
        self.pieces[length].append(piece)
        self.present |= 1 << length
        self.size += 1

    def _take(self, length: int, n: int) -> list[int]:
        held = self.pieces[length]
        taken = held[-n:]
        del held[-n:]
        if not held:
            self.present &= ~(1 << length)
        self.size -= n
        return taken

    def fill(self) -> tuple[list[int], int]:
        """The longest piece and those that best fill the rest, with the slack left.

        Bit n of ``sums`` says that some multiset of the lengths seen so far adds up to n.  The
        search ends when the room is filled exactly; the sums before each length then tell, from
        the last length back, how many pieces of it were used.
        """
        longest = self.present.bit_length() - 1
        chosen = self._take(longest, 1)
        room = self.capacity - longest
        within = (1 << (room + 1)) - 1
        sums, before = 1, []
        left = self.present & within
        while left and not sums >> room & 1:
            length = left.bit_length() - 1
            left &= ~(1 << length)
            before.append((length, sums))
            copies, n = min(len(self.pieces[length]), room // length), 1
            while copies:
                n = min(n, copies)
                sums |= sums << (n * length) & within
                copies -= n
                n *= 2
        total = sums.bit_length() - 1
        slack = room - total
        for length, earlier in reversed(before):
            used = 0
            while not earlier >> total & 1:
                total -= length
                used += 1
            if used:
                chosen += self._take(length, used)
        return chosen, slack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                pool_pieces: int = POOL_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    Pieces are dealt evenly over the tasks by a hash; each task keeps a pool of at most
    ``pool_pieces`` and repeatedly takes out the set with minimum slack.  While more pieces are to
    come, only exactly filled sequences leave the pool's first half, so padding is left to the last
    sequences of a task.  No piece is ever cut here.
    """
    schema = pieces.schema
    arrow_fields = list(to_arrow_schema(schema))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        sequences = 0
        held: list[dict] = []

        def packed(rows: list[dict], last: bool) -> tuple[list[dict], list[dict]]:
            nonlocal sequences
            pool = LengthPool(capacity)
            for i, row in enumerate(rows):
                pool.add(row["length"], i)
            out, kept = [], []
            while pool.size:
                chosen, slack = pool.fill()
                if slack and not last and len(kept) < pool_pieces // 2:
                    kept += [rows[i] for i in chosen]
                    continue
                offset = 0
                for i in chosen:
                    out.append(rows[i] | {"sequence_id": first + sequences, "offset": offset})
                    offset += rows[i]["length"]
                sequences += 1
            return out, kept

        target = pa.schema([*arrow_fields, ("sequence_id", pa.int64()), ("offset", pa.int64())])
        for batch in batches:
            held += batch.to_pylist()
            if len(held) >= pool_pieces:
                out, held = packed(held, last=False)
                yield pa.RecordBatch.from_pylist(out, schema=target)
        out, held = packed(held, last=True)
        yield pa.RecordBatch.from_pylist(out, schema=target)

    # Sorted, so that a task that is run again gives its sequences the same numbers.
    dealt = (pieces.repartition(F.xxhash64("doc_id", "start"))
             .sortWithinPartitions(*schema.names))
    return dealt.mapInArrow(pack, StructType([*schema, StructField("sequence_id", LongType()),
                                              StructField("offset", LongType())]))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return pack_pieces(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
