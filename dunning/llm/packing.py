"""Pack token pieces into sequences of a fixed length by bounded-space best fit.

Pieces are dealt to groups that fill some thousand sequences each, packed on their own.
A packer holds a fixed number of open sequences at most, keyed by their free
space in a bitset: the best fit for a piece is the lowest set bit at or above
its length.  When too many are open, the fullest closes first.  Each group
takes its pieces from long to short, so the short ones fill the gaps.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.llm.saved import saved
from dunning.llm.tokens import vocabulary_path, word_encoder

END_OF_DOCUMENT = 0
SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
#: A group fills so many sequences, or has so many pieces where they are very short.
GROUP_SEQUENCES = 1000
GROUP_PIECES = 200_000
PART_BYTES = 2 << 20


def best_fit(lengths: Iterable[int], room: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> Iterator[tuple[int, int]]:
    """(sequence, offset) for each length in turn; sequences are numbered from 0."""
    free_bits, by_free, n_open, n_made = 0, defaultdict(list), 0, 0
    for length in lengths:
        fitting = free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = by_free[free].pop()
            if not by_free[free]:
                free_bits &= ~(1 << free)
            n_open -= 1
        else:
            free, sequence, n_made = room, n_made, n_made + 1
        yield sequence, room - free
        if free > length:
            if n_open == most_open:
                fullest = (free_bits & -free_bits).bit_length() - 1
                by_free[fullest].pop()
                if not by_free[fullest]:
                    free_bits &= ~(1 << fullest)
                n_open -= 1
            by_free[free - length].append(sequence)
            free_bits |= 1 << (free - length)
            n_open += 1


def token_pieces(documents: DataFrame, vocabulary: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's tokens and an end token, cut only if longer than ``room``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_path(vocabulary))
        for batch in batches:
            for part in _parts(batch):
                rows, pieces = [], []
                for row, ids in enumerate(encoder.encode(part.column("text"))):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for start in range(0, len(ids), room):
                        piece = ids[start:start + room]
                        rows.append(row)
                        pieces.append((start // room, start, len(piece), zlib.crc32(piece)))
                numbers = [pa.array(column, kind) for column, kind in zip(zip(*pieces), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(rows)), *numbers],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of some PART_BYTES of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(starts[:-1], starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def packed_sequences(documents: DataFrame, vocabulary: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place all documents' tokens in sequences of at most ``room`` tokens.

    One row per piece: those of :func:`token_pieces` with sequence_id and offset,
    gapless from 0.  A null or empty text is its end token alone.  Rows without a
    doc_id and repeated rows are packed like all others.
    """
    pieces = saved(token_pieces(documents, vocabulary, room), "pieces")
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("tokens"), F.count("*").alias("pieces")).first()
    groups = max(1, round(total.tokens / (room * GROUP_SEQUENCES)), round(total.pieces / GROUP_PIECES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        placed = np.array(list(best_fit(rows["length"].tolist(), room)), np.int64)
        return rows.assign(sequence_id=rows["part"].astype("int64") * (1 << 32) + placed[:, 0], offset=placed[:, 1]).drop(columns="part")

    return (pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("int"))
            .groupBy("part").applyInPandas(
                pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
