"""Token ids in files of fixed-width numbers that can be read from any place.

Every id takes the least number of bits that the vocabulary needs. A file holds

    blocks      ``BLOCK`` ids each (the last one fewer), packed and filled up to whole bytes
    directory   an Arrow stream with one row per document: id, start, length (in ids)
    offsets     where each block and the directory start, and the end (64-bit numbers)
    tail        bits per id, number of ids, number of blocks (64-bit numbers), ``MAGIC``

so a reader finds a document by the tail, its blocks by their offsets, and unpacks only
those, as whole arrays. Files are written by Spark's tasks. The table of files names those
of tasks that ended well, and is all that a reader goes by; what a lost task left is ignored.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import REMEMBERED, normalize, stretches
from .storage import shared_folder, stored
from .text import parts

#: Ids that are packed together. A multiple of 8, so that full blocks need no filling.
BLOCK = 1 << 16
#: Ids after which a task starts a new file.
FILE_IDS = 1 << 26
#: Documents that a task sorts and writes.
DOCUMENTS_PER_TASK = 20_000
MAGIC = b"IDSPACK1"
TAIL = 3 * 8 + len(MAGIC)

FILES = "part int, number int, path string, documents long, ids long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Numbers below ``2**bits`` one behind the other, lowest bits first."""
    wide = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(wide, axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` numbers that ``pack`` wrote."""
    found = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = found
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file that Spark names, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class TokenFile:
    """One file while it is written. Only the open block and the directory are in memory."""

    def __init__(self, folder: str, bits: int):
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        storage, path = open_storage(self.path)
        storage.create_dir(os.path.dirname(path), recursive=True)
        self.file = storage.open_output_stream(path)
        self.bits = bits
        self.waiting: list[np.ndarray] = []
        self.open_ids, self.ids = 0, 0
        self.offsets = [0]
        self.documents: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.documents.append((doc_id, self.ids, len(ids)))
        self.ids += len(ids)
        self.waiting.append(ids)
        self.open_ids += len(ids)
        if self.open_ids >= BLOCK:
            self.write_blocks(self.open_ids // BLOCK * BLOCK)

    def write_blocks(self, count: int) -> None:
        waiting = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        for start in range(0, count, BLOCK):
            data = pack(waiting[start : min(start + BLOCK, count)], self.bits)
            self.file.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.waiting, self.open_ids = [waiting[count:]], len(waiting) - count

    def close(self) -> tuple[str, int, int]:
        """Write what is left; returns the path, the number of documents and of ids."""
        self.write_blocks(self.open_ids)
        doc_ids, starts, lengths = zip(*self.documents)
        directory = pa.record_batch(
            {"id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64())}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, directory.schema) as stream:
            stream.write_batch(directory)
        data = sink.getvalue()
        self.file.write(data)
        offsets = [*self.offsets, self.offsets[-1] + len(data)]
        self.file.write(np.array([*offsets, self.bits, self.ids, len(self.offsets) - 1], "<i8").tobytes() + MAGIC)
        self.file.close()
        return self.path, len(self.documents), self.ids


class TokenReader:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        storage, path = open_storage(path)
        self.file = storage.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(TAIL, size - TAIL)
        if tail[-len(MAGIC) :] != MAGIC:
            raise ValueError(f"{path} is not a file of packed token ids")
        self.bits, self.ids, blocks = np.frombuffer(tail[: -len(MAGIC)], "<i8").tolist()
        count = blocks + 2
        self.offsets = np.frombuffer(self.file.read_at(count * 8, size - TAIL - count * 8), "<i8")

    def directory(self) -> pa.Table:
        """One row per document in the order of the file: id, start, length."""
        start, end = self.offsets[-2:].tolist()
        return pa.ipc.open_stream(self.file.read_at(end - start, start)).read_all()

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start`` on; only their blocks are read."""
        if not length:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (start + length - 1) // BLOCK
        begin, end = int(self.offsets[first]), int(self.offsets[last + 1])
        data = self.file.read_at(end - begin, begin)
        # Full blocks end at whole bytes, so neighbouring blocks unpack as one.
        found = unpack(data, self.bits, min((last + 1) * BLOCK, self.ids) - first * BLOCK)
        return found[start - first * BLOCK :][:length]


class StretchEncoder:
    """Encodes texts with the ``tokenizers`` library, each different stretch between white
    space once.

    That is exact for vocabularies of lower-case words, whose tokens never reach across
    white space. Texts are composed and put in lower case as a whole, which is many times
    faster than word by word. The few that hold a special string go to the library as they are.
    """

    def __init__(self, content: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
        self.whole = Tokenizer.from_str(content)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.plain = Tokenizer.from_str(json.dumps(json.loads(content) | {"normalizer": None, "added_tokens": [], "truncation": None}))
        self.special = [token.content.lower() for token in self.whole.get_added_tokens_decoder().values()]
        self.bits = max(end_id, *self.whole.get_vocab(with_added_tokens=True).values()).bit_length()
        self.number = "<u2" if self.bits <= 16 else "<u4"
        self.end = np.array([end_id], self.number).tobytes()
        self.known: dict[str, bytes] = {}
        sample = "One Ünïcode, two"
        if self.encode([sample])[0] != self.encode_whole(sample):
            raise ValueError("this is not a vocabulary of lower-case words")

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, self.number).tobytes() + self.end

    def encode_stretches(self, new: list[str]) -> list[bytes]:
        """Ids of each stretch, all encoded as one sequence and cut again."""
        found = self.plain.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, self.number).tobytes()
        starts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1)) * np.dtype(self.number).itemsize
        return [ids[start:end] for start, end in pairwise(starts.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with the end id behind them."""
        lower = [normalize(text) for text in texts]
        special = [any(s in text for s in self.special) for text in lower]
        cut = [[] if whole else stretches(text) for text, whole in zip(lower, special)]
        wanted = set().union(*cut)
        if len(self.known) > REMEMBERED:
            self.known = {s: self.known[s] for s in wanted if s in self.known}
        new = list(wanted.difference(self.known))
        self.known.update(zip(new, self.encode_stretches(new)))
        ids = self.known.__getitem__
        return [self.encode_whole(text) if whole else b"".join(map(ids, found)) + self.end for text, whole, found in zip(texts, special, cut)]


def deal_out(ids: pa.Array, limits: np.ndarray) -> np.ndarray:
    """The part that each row belongs to, so that parts in order hold ids in ascending order.

    ``limits`` are ids that cut the table into parts of one size. An id with very many rows
    is several limits; its rows are dealt out to all parts that it may lie in.
    """
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    values = ids.fill_null(0).to_numpy(zero_copy_only=False)
    first, last = np.searchsorted(limits, values, "left"), np.searchsorted(limits, values, "right")
    return np.where(known, first + np.arange(len(values)) % (last - first + 1), 0).astype(np.int32)


def write_token_files(
    docs: DataFrame, vocabulary_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text and write the ids to files, in ascending order of the documents' ids.

    ``end_id`` follows each text's ids. Ids of documents are whole numbers. Returns the table
    of files, in order by ``part`` and ``number``: their paths and how many documents and ids
    each holds. It is needed to read them.

    A null or empty text is its end id alone. Documents without an id come first; rows that
    share an id follow each other. An empty table gives no file.

    Texts are encoded once, where they are read, and only their ids travel: the ranges of
    documents for each task are looked up beforehand.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()
    bits = StretchEncoder(content, end_id).bits
    tasks = max(1, -(-docs.count() // DOCUMENTS_PER_TASK))
    shares = [k / tasks for k in range(1, tasks)]
    found = docs.agg(F.percentile_approx(id_col, shares, max(10_000, 20 * tasks)).alias("v")).first()["v"] if shares else None
    context = docs.sparkSession.sparkContext
    shared, limits = context.broadcast(content), context.broadcast(np.array(found or [], np.int64))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StretchEncoder(shared.value, end_id)
        for batch in parts(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            part = deal_out(batch.column("id"), limits.value)
            yield pa.RecordBatch.from_arrays([pa.array(part), batch.column("id"), pa.array(ids, pa.binary())], ["part", "id", "ids"])

    ordered = (
        rows.mapInArrow(encoded, "part int, id long, ids binary")
        .repartitionById(len(limits.value) + 1, F.col("part"))
        .sortWithinPartitions(F.asc_nulls_first("id"))
        .select("id", "ids")
    )
    folder = f"{shared_folder(docs.sparkSession)}/orderlake-{uuid.uuid4().hex}/token-files"
    number = "<u2" if bits <= 16 else "<u4"

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, file = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for doc_id, data in zip(batch.column("id").to_pylist(), batch.column("ids")):
                file = file or TokenFile(folder, bits)
                file.add(doc_id, np.frombuffer(data.as_buffer(), number))
                if file.ids >= FILE_IDS:
                    files.append(file.close())
                    file = None
        if file:
            files.append(file.close())
        for place, (path, documents, count) in enumerate(files):
            yield pa.RecordBatch.from_pylist(
                [{"part": task, "number": place, "path": path, "documents": documents, "ids": count}],
                pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]),
            )

    return stored(ordered.mapInArrow(written, FILES), "table-of-token-files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, ``start`` (the ids of all documents before it),
    ``n_tokens`` and ``token_ids`` (binary: little-endian unsigned 32-bit integers)."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, of some 67 million ids.
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0))).select("path", "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                reader = TokenReader(path)
                directory = reader.directory().combine_chunks()
                starts, lengths = (directory.column(c).to_numpy() for c in ("start", "length"))
                at = 0
                while at < len(starts):
                    # As many documents as fill some blocks are read and unpacked at once.
                    end = max(at + 1, int(np.searchsorted(starts, starts[at] + 16 * BLOCK)))
                    found = reader.read(int(starts[at]), int(starts[end - 1] + lengths[end - 1] - starts[at]))
                    ids = [one.tobytes() for one in np.split(found, starts[at + 1 : end] - starts[at])]
                    columns = [
                        directory.column("id").slice(at, end - at).combine_chunks(),
                        pa.array(starts[at:end] + start),
                        pa.array(lengths[at:end]),
                        pa.array(ids, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "token_ids"])
                    at = end

    spread = placed.repartition(max(1, files.count()))
    found = spread.mapInArrow(read, "id long, start long, n_tokens long, token_ids binary")
    return found.withColumnRenamed("id", id_col)
