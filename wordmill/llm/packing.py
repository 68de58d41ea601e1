"""Sum-of-squares packing of tokenized documents into windows of fixed length.

Each document goes, as it comes, to the fill level that keeps the sum of squared counts
of partly filled windows smallest. That evens out the levels, so that a gap of the right
size is usually at hand. Partitions are packed independently.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordmill.llm.bpe import PATTERN, PieceMemory
from wordmill.llm.workers import worker_copy

WINDOW = 1024
END_ID = 0
#: Partly filled windows held at once; beyond it they are poured together.
OPEN_WINDOWS = 4096
ROWS_OUT = 2000
SCHEMA = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the code
    points from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class VocabularyFile:
    """Ids of texts by a byte-level BPE vocabulary of the tokenizers library."""

    def __init__(self, content: str) -> None:
        self.model = Tokenizer.from_str(content).model
        self.letters, self.split = byte_letters(), regex.compile(PATTERN).findall
        self.ids = PieceMemory(self.encode).ids

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            tokens = [piece] if piece[1:].isalpha() and piece[0] == " " else self.split(piece)
            words = (t.encode().decode("latin-1").translate(self.letters) for t in tokens)
            yield array("i", [token.id for word in words for token in self.model.tokenize(word)]).tobytes()


class Packer:
    """Places pieces of up to ``size`` tokens into windows and hands out full ones.

    A piece is (doc_id, start, ids, doc_tokens), with ids as bytes of four to a token.
    """

    def __init__(self, size: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> None:
        self.size, self.limit = size, open_windows
        self.levels = np.zeros(size + 1, np.int64)  # windows at each fill level; the last stays 0
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]

    def level(self, n: int) -> int:
        """The fill level, 0 for a new window, that leaves the smallest sum of squares."""
        counts = self.levels
        change = 2 * (counts[n:] - counts[:self.size + 1 - n])  # one window moves from h to h + n
        change[0] = 2 * counts[n] + 1
        change[1:] += 2
        change[-1] -= 1                                         # a full window leaves the count
        if n == self.size:
            return 0
        change[1:][counts[1:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, piece: tuple) -> Iterator[list[tuple]]:
        n = len(piece[2]) // 4
        at = self.level(n)
        window = self.open[at].pop() if at else []
        self.levels[at] -= bool(at)
        window.append(piece)
        if at + n == self.size:
            yield window
            return
        self.open[at + n].append(window)
        self.levels[at + n] += 1
        if self.levels.sum() > self.limit:
            yield from self.pour()

    def pour(self) -> Iterator[list[tuple]]:
        """Fill windows from the open ones, cutting pieces; only the last may have a gap."""
        window, room = [], self.size
        for doc_id, start, ids, total in chain.from_iterable(chain.from_iterable(self.open)):
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                window.append((doc_id, start, part, total))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield window
                    window, room = [], self.size
        if window:
            yield window
        self.levels[:], self.open = 0, [[] for _ in range(self.size)]


def _windows(texts: Iterator[tuple], vocabulary: VocabularyFile, size: int) -> Iterator[list[tuple]]:
    packer, end = Packer(size), array("i", [END_ID]).tobytes()
    for doc_id, text in texts:
        ids = vocabulary.ids(text or "") + end
        total, whole = len(ids) // 4, len(ids) // 4 // size * size
        for start in range(0, whole, size):
            yield [(doc_id, start, ids[4 * start:4 * (start + size)], total)]
        if whole < total:
            yield from packer.add((doc_id, whole, ids[4 * whole:], total))
    yield from packer.pour()


def pack_documents(docs: DataFrame, vocabulary: str, size: int = WINDOW) -> DataFrame:
    """Pieces of documents in sequences of at most ``size`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. ``vocabulary`` is the content
    of a tokenizer file, broadcast because its size is fixed. Each document is its ids
    and END_ID, so null and empty texts are one token. Returns doc_id, start (tokens of
    the document before the piece), ids (32-bit little-endian), doc_tokens, sequence_id and
    offset in the sequence. A sequence lies within one partition, and a repeated task
    numbers it alike as long as its input comes from files.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_copy(held, VocabularyFile)
        texts = ((i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column("doc_id"), b.column("text"), strict=True))
        sequence, rows = TaskContext.get().partitionId() << 33, []
        for window in _windows(texts, tokenizer, size):
            offset = 0
            for piece in window:
                rows.append((*piece, sequence, offset))
                offset += len(piece[2]) // 4
            sequence += 1
            if len(rows) >= ROWS_OUT:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in ("", "", "ids", "", "", "")]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def vocabulary_file(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return piece_digests(pack_documents(docs, vocabulary_file()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
