"""Documents rearranged for training a model to fill in a missing middle part.

A text is cut at two places into prefix, middle and suffix, and the middle goes
last, behind markers.  The parts travel as pieces of a bounded number of tokens:

1. every text is cut into pieces with their place in the rearranged text;
2. one shuffle brings the pieces of a text together, sorted by place, so that
   a task streams a text of any length, piece by piece;
3. the markers found in that stream tell where each piece belongs in the original.
   Sorting by these places, within the same partitions, rebuilds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakeflow.llm.words import slices

PIECE_TOKENS = 4096
BATCH_BYTES = 1 << 22
PLAIN_PERCENT = 10          # texts left as they are
SUFFIX_FIRST_PERCENT = 20   # of the others, those whose suffix goes first

_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARKS = [b"<P>", b"<M>", b"<S>"]     # before prefix, middle and suffix
_PIECES = "row bigint, at bigint, piece binary, id {id}, n bigint, form string, prefix_chars bigint, middle_chars bigint"


def _cuts(part, draws: np.ndarray) -> Iterator[tuple]:
    """Per text its tokens' byte offsets, the two places of the cuts and the characters of prefix and middle.

    A token is a run of the letters A to Z or any other single character.
    """
    letter = _LETTERS[part.data]
    edge = np.zeros(len(letter) + 1, bool)
    edge[part.offsets] = True
    character = (part.data & 0xC0) != 0x80
    begins = character.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1]) | edge[1:-1]
    starts = np.append(np.flatnonzero(begins), len(letter))
    characters = np.append(0, np.cumsum(character))
    bounds = np.searchsorted(starts[:-1], part.offsets)
    n = np.diff(bounds)
    low, high = np.sort(draws % (n + 1)[:, None], axis=1).T
    at = [characters[starts[bounds[:-1] + cut]] for cut in (0, low, high)]
    return zip((starts[a:b + 1] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())),
               low.tolist(), high.tolist(), (at[1] - at[0]).tolist(), (at[2] - at[1]).tolist())


def _cut_up(piece_tokens: int):
    """Cuts texts into the pieces of their rearranged form; the first one also has the text's figures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch[c].to_numpy() for c in ("draw_1", "draw_2")], axis=1)
            plain, suffix_first = (batch[c].to_pylist() for c in ("plain", "suffix_first"))
            figures = []
            for part in slices(batch["text"]):
                of, at, pieces = [], [], []
                data = part.data.tobytes()
                for starts, low, high, before, between in _cuts(part, draws[part.first:part.first + len(part)]):
                    row, n = len(figures), len(starts) - 1
                    if plain[row]:
                        parts = [(b"", 0, n)]
                        figures.append((n, "plain", None, None))
                    else:
                        first, middle, last = zip(_MARKS, (0, low, high), (low, high, n))
                        parts = [last, first, middle] if suffix_first[row] else [first, last, middle]
                        figures.append((n, "spm" if suffix_first[row] else "psm", before, between))
                    begun = len(at)
                    for mark, start, end in parts:
                        for i in range(start, max(end, start + 1), piece_tokens):
                            pieces.append(mark + data[starts[i]:starts[min(end, i + piece_tokens)]])
                            of.append(row)
                            at.append(len(at) - begun)
                            mark = b""
                rows = pa.array(of, pa.int64())
                heads = pa.array([row if place == 0 else None for row, place in zip(of, at)], pa.int64())
                told = [pa.array(column, kind) for column, kind in zip(
                    zip(*figures), (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch["home"].take(rows), batch["row"].take(rows), pa.array(at, pa.int64()), pa.array(pieces, pa.binary()),
                     *(column.take(heads) for column in (batch["id"], *told))], names=["home", *_names(_PIECES)])
    return run


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(", ")]


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The pieces of each text, one text after the other: (row, pieces)."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _gathered(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _digested(schema: pa.Schema):
    """Digests the rearranged texts and gives their pieces the places they have in the original.

    The figures and the digest come first, in a row without a piece.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row, pieces in _streamed(batches):
            digest, segment = hashlib.sha256(), 0
            for _, at, piece, *told in pieces:
                if at == 0:
                    figures = told
                digest.update(piece)
                # The text itself holds no marker, and a marker is never cut.
                if figures[2] != "plain" and piece[:3] in _MARKS:
                    segment, piece = _MARKS.index(piece[:3]), piece[3:]
                yield (row, segment << 40 | at, piece, *[None] * len(figures), None)
            yield (row, -1, b"", *figures, digest.hexdigest())
    return lambda batches: _gathered(rows(batches), schema)


def _restored(schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, pieces in _streamed(batches):
            digest = hashlib.sha256()
            _, _, _, *figures = next(pieces)
            for piece in pieces:
                digest.update(piece[2])
            yield (*figures, digest.hexdigest())
    return lambda batches: _gathered(rows(batches), schema)


def _joined(schema: pa.Schema):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, pieces in _streamed(batches):
            _, _, first, *figures = next(pieces)
            yield (*figures, b"".join([first, *(piece[2] for piece in pieces)]).decode(errors="replace"))
    return lambda batches: _gathered(rows(batches), schema)


def _map(table: DataFrame, function, columns: StructType) -> DataFrame:
    return table.mapInArrow(function(to_arrow_schema(columns)), columns)


def _pieces(docs: DataFrame, id_col: str, text_col: str, piece_tokens: int) -> DataFrame:
    """The pieces of all rearranged texts, sorted; those of a text are in one partition."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    seed = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(seed, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    marked = reduce(Column.__or__, (F.col("text").contains(mark.decode()) for mark in _MARKS))
    rows = texts.select(
        "id", "text", draws[0].alias("draw_1"), draws[1].alias("draw_2"),
        ((F.col("text") == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT)).alias("plain"),
        (draws[3] % 100 < SUFFIX_FIRST_PERCENT).alias("suffix_first"),
        # The partition follows from the content, since a row may get another number when a lost task runs again.
        F.xxhash64("id", "text").alias("home"), F.monotonically_increasing_id().alias("row"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (rows.mapInArrow(_cut_up(piece_tokens), f"home bigint, {_PIECES.format(id=id_type)}")
            .repartition("home").drop("home").sortWithinPartitions("row", "at"))


def infilling_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Every text in the form to train on: (id_col, n, form, prefix_chars, middle_chars, text).

    Texts have ``n`` tokens and are cut at two places drawn from a hash of their id.
    ``form`` is ``psm`` for ``<P>prefix<S>suffix<M>middle``, ``spm`` for
    ``<S>suffix<P>prefix<M>middle``, and ``plain`` for texts left as they are: a tenth of all, empty
    ones and those that contain a marker.  The lengths of the parts are in characters, null for plain texts.

    A null text is empty, and a null id draws like an empty one.  Repeated rows and ids each give a row.
    Other columns are ignored.
    """
    pieces = _pieces(docs, id_col, text_col, piece_tokens)
    return _map(pieces, _joined, StructType(pieces.schema[3:].fields).add("text", "string")).withColumnRenamed("id", id_col)


def infilling_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Like ``infilling_texts``, with SHA-256 digests in place of the text.

    ``output_sha256`` is that of the rearranged text, and ``restored_sha256`` that of the original as
    rebuilt from it.  No task holds more than some pieces of a text at once.
    """
    pieces = _pieces(docs, id_col, text_col, piece_tokens)
    placed = _map(pieces, _digested, StructType(list(pieces.schema)).add("output_sha256", "string"))
    placed = placed.sortWithinPartitions("row", "at")
    return _map(placed, _restored, StructType(placed.schema[3:].fields).add("restored_sha256", "string")).withColumnRenamed("id", id_col)
