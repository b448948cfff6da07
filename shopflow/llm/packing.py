"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from shopflow.llm.common import read_table, ready
from shopflow.llm.token_ids import ByteTokenizer, pack

ID_BYTES = 4
#: Tokens that are packed together; each such group ends with at most one sequence that has room left for a cut piece.
GROUP_TOKENS = 1 << 22
#: Room in a sequence that is worth cutting a document for.
LEAST_CUT = 64
#: Bits of a sequence's number within its task.
SEQUENCE_BITS = 33

#: A stretch of a document: the document's number in its group, and its first and last place there.
Piece = tuple[int, int, int]


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each piece: pieces go by falling size, each into the first bin with room for it.

    A tournament tree over the bins holds the most room in any bin below each
    node, so a piece finds its bin in as many steps as the tree is high.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins = [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size, node = sizes[piece], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[piece] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins


def fill_up(bins: list[list[Piece]], capacity: int, least: int) -> list[list[Piece]]:
    """Empties the bins with most room into the others, cutting pieces where a bin has room for ``least`` or more."""
    room = {id(pieces): capacity - sum(end - start for _, start, end in pieces) for pieces in bins}
    bins = sorted(bins, key=lambda pieces: room[id(pieces)], reverse=True)
    giver: list[Piece] = []
    for taker in bins:
        left = room[id(taker)]
        while giver and left >= least:
            doc, start, end = giver.pop()
            cut = min(end, start + left)
            taker.append((doc, start, cut))
            left -= cut - start
            if cut < end:
                giver.append((doc, cut, end))
        if not giver and left >= least:
            giver = taker
    return [pieces for pieces in bins if pieces]


def pack_group(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` tokens that hold documents of these lengths.

    Documents longer than a sequence are cut into full ones and a rest.
    """
    pieces = [(doc, start, min(start + capacity, n)) for doc, n in enumerate(lengths) for start in range(0, n, capacity)]
    bins: dict[int, list[Piece]] = {}
    for piece, at in zip(pieces, first_fit_decreasing([end - start for _, start, end in pieces], capacity)):
        bins.setdefault(at, []).append(piece)
    return fill_up(list(bins.values()), capacity, LEAST_CUT)


@lru_cache(1)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def groups(rows: Iterator[tuple], most: int) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and packed tokens of documents, in groups that end once they have ``most`` tokens."""
    names, tokens, size = [], [], 0
    for name, ids in rows:
        names.append(name)
        tokens.append(ids)
        size += len(ids) // ID_BYTES
        if size >= most:
            yield names, tokens
            names, tokens, size = [], [], 0
    if names:
        yield names, tokens


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Tokenizes whole texts and packs them into sequences of at most ``length`` tokens with little padding.

    ``tokenizer_file`` is a byte-level BPE definition (.json); each document ends
    with ``end_id``, so a null or empty text is that token alone. Returns a row
    per piece of a document: ``doc_id, start`` (tokens of the document before it),
    ``ids`` (unsigned 32-bit little-endian numbers), ``doc_tokens, sequence_id`` and
    ``offset``, its place in the sequence. Pieces joined by ``offset`` are a sequence.

    Texts are dealt to tasks at random, whatever their ids, and each task packs one
    group of documents after the other, so that long and short ones mix. Only a
    document that is too long for a sequence, or whose sequence would stay nearly
    empty, is cut. At most one sequence of a group lacks ``LEAST_CUT`` tokens or more.
    """
    spark = ready(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        known = spark.sparkContext.broadcast(f.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(known.value), pack([end_id])
        sequence = TaskContext.get().partitionId() << SEQUENCE_BITS
        rows = ((doc_id, tokenizer.encode(text.as_py()) + end)
                for batch in batches for doc_id, text in zip(batch["doc_id"], batch["text"]))
        for names, tokens in groups(rows, GROUP_TOKENS):
            placed = []
            for pieces in pack_group([len(ids) // ID_BYTES for ids in tokens], length):
                offset = 0
                for doc, start, stop in pieces:
                    placed.append({"doc_id": names[doc], "start": start, "ids": tokens[doc][ID_BYTES * start:ID_BYTES * stop],
                                   "doc_tokens": len(tokens[doc]) // ID_BYTES, "sequence_id": sequence, "offset": offset})
                    offset += stop - start
                sequence += 1
            yield pa.RecordBatch.from_pylist(placed, schema)

    numbers = ["doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("start", pa.int64()),
                        ("ids", pa.binary()), *((name, pa.int64()) for name in numbers)])
    return docs.select("doc_id", "text").hint("rebalance").mapInArrow(place, from_arrow_schema(schema))


def document_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 2048 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, end_id=1).select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
