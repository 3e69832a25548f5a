"""Token ids of a corpus in word-aligned binary files.

Ids are packed by Simple-8b: each 64-bit word holds a 4-bit selector and as
many ids as fit at one width. Words are grouped into blocks of 128 ids, and
the offset of each block is stored, so a reader decodes all blocks at once or
any one alone. An id of 60 bits or more is an escape: its word holds an index
into a list of whole 64-bit values.

The files are Parquet, each row a segment of consecutive documents with their
ids' packed words. Spark's committer thus writes them to any store, and a
task that runs twice leaves one copy. Segments and documents lie in ascending
order of ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import pieces, read_table
from hexwatch.llm.workspace import Workspace

BLOCK = 128
#: Ids in a word, and bits of each, by selector; selector 0 is the escape.
COUNT = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTH = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint64)
#: Appended to each document.
END_ID = 2
#: Text pieces whose ids a worker remembers; later ones are encoded each time.
REMEMBERED_PIECES = 800_000
SEGMENT_BYTES = 1 << 20

SEGMENT = "part int, first long, doc_ids array<long>, lengths array<long>, words binary, offsets binary, escapes binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the word offset of each block, and escaped values of unsigned 64-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + 60), dtype=np.uint64)
    body = np.zeros(blocks * BLOCK, dtype=np.uint64)
    body[: len(ids)] = ids
    padded[:, :BLOCK] = body.reshape(blocks, BLOCK)
    bits = np.zeros(padded.shape, dtype=np.uint8)
    bits[:, :BLOCK] = np.clip((body.astype(np.float64).view(np.int64) >> 52) - 1022, 0, 64).reshape(blocks, BLOCK)
    widest = {1: bits}
    for n in (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60):
        part = max(k for k in widest if k < n and 2 * k >= n)
        wide = widest[part].copy()
        np.maximum(wide[:, : part - n], widest[part][:, n - part :], out=wide[:, : part - n])
        widest[n] = wide
    # Lower selectors hold more ids; the lowest that fits wins.
    unfit = np.full(padded.shape, 16, dtype=np.uint8)
    for s in range(1, len(COUNT)):
        np.minimum(unfit, np.where(widest[int(COUNT[s])] <= np.uint8(WIDTH[s]), np.uint8(s), np.uint8(16)), out=unfit)
    selector = unfit & np.uint8(15)

    at, live, steps = np.zeros(blocks, dtype=np.int64), np.arange(blocks), []
    while len(live):
        s = selector[live, at[live]]
        steps.append((live, at[live], s))
        at[live] += COUNT[s]
        live = live[at[live] < BLOCK]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32), np.zeros(0, np.uint64)
    block, place, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(block, kind="stable")
    block, place, chosen = block[order], place[order], chosen[order]
    words = chosen.astype(np.uint64)
    for s in range(1, len(COUNT)):
        own = np.flatnonzero(chosen == s)
        for k in range(int(COUNT[s]) if len(own) else 0):
            words[own] |= padded[block[own], place[own] + k] << (np.uint64(4) + np.uint64(k) * WIDTH[s])
    own = np.flatnonzero(chosen == 0)
    words[own] = np.arange(len(own), dtype=np.uint64) << np.uint64(4)
    offsets = np.searchsorted(block, np.arange(blocks + 1)).astype(np.uint32)
    return words, offsets, padded[block[own], place[own]]


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` stored."""
    blocks = len(offsets) - 1
    out = np.zeros((blocks, BLOCK + 60), dtype=np.uint64)
    chosen = (words & np.uint64(15)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNT[chosen])])
    block = np.repeat(np.arange(blocks), np.diff(offsets.astype(np.int64)))
    place = before[:-1] - before[offsets[:-1]][block]
    flat = block * (BLOCK + 60) + place
    for s in range(1, len(COUNT)):
        own = np.flatnonzero(chosen == s)
        mask = (np.uint64(1) << WIDTH[s]) - np.uint64(1)
        for k in range(int(COUNT[s]) if len(own) else 0):
            out.reshape(-1)[flat[own] + k] = (words[own] >> (np.uint64(4) + np.uint64(k) * WIDTH[s])) & mask
    own = np.flatnonzero(chosen == 0)
    out.reshape(-1)[flat[own]] = escapes[(words[own] >> np.uint64(4)).astype(np.int64)]
    return out[:, :BLOCK].reshape(-1)[:n]


class _Encoder(dict):
    """Ids, as bytes, of each piece of text that follows a space.

    No token of a byte-level vocabulary spans the border before a space that
    has a character other than white space next to it, so pieces encode apart
    as they do together. Most pieces are letters with at most a full stop or
    comma after them; those go straight to the vocabulary's merges.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The character that stands for each byte; bytes of two-byte characters are taken from such characters.
        self._character = {b: as_bytes.pre_tokenize_str(chr(b))[0][0] for b in range(128)}
        for c in range(128, 2048):
            self._character |= dict(zip(chr(c).encode(), as_bytes.pre_tokenize_str(chr(c))[0][0], strict=True))
        self._sign = {sign: self.whole(sign) for sign in (".", ",")}

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a space and a run of letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._character)
        return array("I", [token.id for token in self._merge(self._character[32] + word)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise ValueError("white space on both sides of a border")
        if piece.isalpha() and len(piece) < 100 and ord(max(piece)) < 2048:
            ids = self._letters(piece)
        elif piece[-1] in self._sign and piece[:-1].isalpha() and len(piece) < 100 and ord(max(piece)) < 2048:
            ids = self._letters(piece[:-1]) + self._sign[piece[-1]]
        else:
            ids = self.whole(" " + piece)
        if len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return self.whole(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _Encoder:
    return _Encoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode each text, add the end id, and write the ids to a new folder ``path``.

    A null text is an empty one, so it leaves the end id alone. Repeated rows
    are all written. Rows without a ``doc_id`` come first. The tokenizer file
    must be readable on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = array("I", [END_ID]).tobytes()
        for batch in pieces(batches, size=SEGMENT_BYTES):
            coded = [encoder.encode(text or "") + end for text in batch.column("text").to_pylist()]
            lengths = [len(c) // 4 for c in coded]
            packed = pack(np.frombuffer(b"".join(coded), np.uint32))
            row = [part, first, batch.column("doc_id").to_pylist(), lengths, *(x.tobytes() for x in packed)]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES, strict=True)], names=_NAMES)
            first += sum(lengths)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SEGMENT).write.parquet(path)


_NAMES = [column.split()[0] for column in SEGMENT.split(", ")]
_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]


def documents_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[np.ndarray]]]:
    """Each stored segment with the ids of its documents."""
    for batch in batches:
        for i in range(batch.num_rows):
            segment = batch.slice(i, 1).to_pylist()[0]
            lengths = np.array(segment["lengths"], dtype=np.int64)
            ids = unpack(*(np.frombuffer(segment[k], t) for k, t in (("words", np.uint64), ("offsets", np.uint32), ("escapes", np.uint64))), int(lengths.sum()))
            yield segment, np.split(ids, np.cumsum(lengths)[:-1])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, decoded from the files at ``path``.

    ``start`` counts the ids of all documents before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, documents in documents_in(batches):
            n = np.array(segment["lengths"], dtype=np.int64)
            start = segment["first"] + np.cumsum(n) - n
            crc = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in documents]
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment["part"]] * len(n), pa.int32()), pa.array(segment["doc_ids"], pa.int64()), pa.array(start), pa.array(n), pa.array(crc, pa.int64())],
                names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.select("part", (F.col("first") + F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("ids"))
    # One row for each written file.
    parts = sizes.groupBy("part").agg(F.max("ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    found = files.mapInArrow(run, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token files of ``docs`` into a new shared folder and return their index."""
    path = Workspace(docs.sparkSession, "tokens").path("ids")
    write_tokens(docs, path, tokenizer_file)
    return token_index(docs.sparkSession, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the corpus' token files, with their count and checksum."""
    return encode_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
