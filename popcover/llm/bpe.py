"""Byte-level BPE over whole texts, encoded in overlapping chunks.

A text is cut into chunks that overlap.  Each chunk is split into pre-tokens
on its own, from a start that may lie inside a token; the split of two
neighbours agrees from the first boundary that both have in their overlap,
so the chunks are stitched there and the pieces are encoded one by one.
Texts of a single chunk are encoded where they lie.  The chunks of longer
texts are dealt out over the cluster as rows of their own, so one very long
text is split by many tasks.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that the rank files are used with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece of the pattern that looks past its own end looks at most this far.
LOOKAHEAD = 3
CHUNK, OVERLAP = 50_000, 1_000
#: Distinct pieces whose ids a task remembers, and texts per Arrow batch.
REMEMBERED, BATCH = 200_000, 256


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def _piece_encoder(ranks: Broadcast) -> Callable[[str], bytes]:
    """Ids of one pre-token, packed; made once per worker process and vocabulary."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
    return lru_cache(REMEMBERED)(lambda piece: array("i", encoding.encode_ordinary(piece)).tobytes())


def boundaries(text: str) -> list[int]:
    """Where the pre-tokens of ``text`` start."""
    return [m.start() for m in regex.finditer(SPLIT, text)]


def stitch(chunks: list[str], starts: list[list[int]], step: int) -> list[str]:
    """The pre-tokens of the text whose chunks begin every ``step`` characters.

    ``starts`` are the boundaries found in each chunk alone.  Where two
    chunks share no boundary in their overlap (one run of letters longer than
    it), the rest of the first is split again together with the second.
    """
    pieces: list[str] = []
    text, at, begun = chunks[0], starts[0], 0  # begun: where `text` lies in the whole
    for k in range(1, len(chunks)):
        offset = k * step - begun
        sure = {s for s in at if offset <= s <= len(text) - LOOKAHEAD}
        meet = next((s + offset for s in starts[k] if s + offset in sure), None)
        if meet is not None:
            own = [s for s in at if s <= meet]
            pieces += [text[a:b] for a, b in zip(own, own[1:])]
            at, text, begun = [s - (meet - offset) for s in starts[k] if s >= meet - offset], chunks[k][meet - offset:], begun + meet
        else:
            sound = [s for s in at if s <= len(text) - LOOKAHEAD] or at[:1]
            pieces += [text[a:b] for a, b in zip(sound, sound[1:])]
            text, begun = text[sound[-1]:offset] + chunks[k][max(0, sound[-1] - offset):], begun + sound[-1]
            at = boundaries(text)
    return pieces + [text[a:b] for a, b in zip(at, [*at[1:], len(text)])]


def _id_lists(pieces: Iterator[list[str]], encode: Callable[[str], bytes]) -> pa.Array:
    packed = [b"".join(map(encode, text)) for text in pieces]
    ends = np.cumsum([0, *map(len, packed)]) // array("i").itemsize
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _joined_tokens(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of ids, one after another; ``tokens`` holds them by id."""
    found = tokens.take(ids.flatten())
    if found.null_count:
        raise ValueError("a token id is outside the vocabulary")
    _, places, data = found.buffers()
    places, data = np.frombuffer(places, np.int64), memoryview(data or b"")
    ends = places[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])].tolist()
    return pa.array([bytes(data[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids",
           chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` plus ``ids_col``: the token ids of each whole text.

    A null text has no ids, like an empty one.  Special tokens are not
    recognised: their strings are ordinary text.  Other columns pass through
    (a column named ``ids_col`` is replaced); repeated rows stay repeated.
    """
    docs = docs.drop(ids_col)
    text = F.col(text_col)
    out = f"{docs._jdf.schema().toDDL()}, `{ids_col}` array<int>"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a fixed vocabulary

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_ids = _piece_encoder(shared)
        split = regex.compile(SPLIT).findall
        for batch in batches:
            for rows in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                texts = rows.column(text_col).to_pylist()
                yield pa.RecordBatch.from_arrays([*rows.columns, _id_lists((split(t or "") for t in texts), piece_ids)],
                                                 [*rows.schema.names, ids_col])

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [boundaries(t) for t in batch.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "_starts"])

    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_chunk")
        texts, starts = rows.column(text_col).to_pylist(), rows.column("_starts").to_pylist()
        ids = _id_lists(iter([stitch(texts, starts, chunk)]), _piece_encoder(shared))
        full = "".join([*(t[:chunk] for t in texts[:-1]), texts[-1]])
        first = rows.slice(0, 1).drop_columns(["_row", "_chunk", "_starts"])
        first = first.set_column(first.schema.get_field_index(text_col), text_col, pa.array([full]))
        return first.append_column(ids_col, ids)

    short = docs.where(text.isNull() | (F.length(text) <= chunk + overlap)).mapInArrow(whole, out)
    cuts = F.sequence(F.lit(0), F.ceil((F.length(text) - overlap) / chunk).cast("int") - 1)
    chunks = (docs.where(F.length(text) > chunk + overlap)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_chunk", F.explode(cuts))
              .withColumn(text_col, F.substring(text, F.col("_chunk") * chunk + 1, F.lit(chunk + overlap)))
              .repartition("_row", "_chunk"))
    split = chunks.mapInArrow(split_chunks, f"{chunks._jdf.schema().toDDL()}, _starts array<int>")
    return short.unionByName(split.groupBy("_row").applyInArrow(joined, out))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` plus ``bytes_col``: the raw bytes that the ids stand for.

    A null list of ids gives no bytes.  An id outside the vocabulary is an error.
    """
    by_id = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(pa.array(by_id, pa.large_binary()))  # a fixed vocabulary
    tokens = tokens.drop(bytes_col)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                yield pa.RecordBatch.from_arrays([*rows.columns, _joined_tokens(rows.column(ids_col), shared.value)],
                                                 [*rows.schema.names, bytes_col])

    return tokens.mapInArrow(whole, f"{tokens._jdf.schema().toDDL()}, `{bytes_col}` binary")
