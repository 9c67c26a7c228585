"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are encoded in ascending ``doc_id`` order, each followed by an end id,
and the ids run on through sequences of ``length`` ids.  A file (Arrow's IPC
file format, uncompressed) holds record batches with

* ``ids`` and ``mask``, fixed-size lists: the ids, and whether each is one (only a
  file's last sequence is padded); they can be mapped into memory and any
  sequence read without copying,
* ``doc_ids`` and ``ends``, lists: the documents that end in the sequence, and
  the position behind each one's end id.

Ids take 16 bits where the vocabulary allows it.  Files get unique names and
count only once their task has reported them, so a repeated task does no harm.
Null texts are empty, null ids sort first, and rows that repeat an id follow
each other in order of their text's hash.  An empty table gives no files.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickshield.session import cut_lineage

BATCH = 256  # sequences in a record batch
PIECE = re.compile(r"[ \n]*(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?!\w)|[^ \n]+)|[ \n]+")
LETTERS = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
#: Byte-level vocabularies show bytes that don't print as the characters from 256 on.
SHOWN = dict(zip([b for b in range(256) if b < 33 or 126 < b < 161 or b == 173], range(256, 512)))
#: White space other than blanks and line feeds.
OTHER_SPACE = [chr(c) for c in (9, 11, 12, 13, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


class Remembered(dict):
    """A table that computes missing values and forgets those not asked for lately: it holds ``2 * most`` at most."""

    def __init__(self, compute: Callable[[str], bytes], most: int):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.pop(key, None)
        value = self[key] = self.compute(key) if value is None else value
        return value


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering words and pieces that recur.

    The tokenizer splits before white space that follows other characters and
    behind letters that neither letters nor digits follow, so the pieces between
    can be encoded one by one.  Texts with white space beyond blanks and line
    feeds, or with one of the tokenizer's special strings, are encoded as a whole.
    """

    def __init__(self, path: str, remembered: int):
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.whole = [*OTHER_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        self.pieces = Remembered(self._piece, 2 * remembered)
        self.words = Remembered(self._word, remembered)

    def _all(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not LETTERS.fullmatch(piece):
            return self._all(piece)
        shown = piece.encode().decode("latin-1").translate(SHOWN)
        return np.array([token.id for token in self.tokenizer.model.tokenize(shown)], self.kind).tobytes()

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def _word(self, word: str) -> bytes:
        return self._split(word if word[0] == "\n" else " " + word)

    def encode(self, text: str) -> np.ndarray:
        if any(mark in text for mark in self.whole):
            data = self._all(text)
        elif not text or text[0] in " \n" or text[-1] in " \n" or any(run in text for run in ("  ", " \n", "\n ", "\n\n")):
            data = self._split(text)
        else:  # single blanks and line feeds between words
            first, *words = text.replace("\n", " \n").split(" ")
            data = self._split(first) + b"".join(map(self.words.__getitem__, words))
        return np.frombuffer(data, self.kind)


@lru_cache(maxsize=1)
def encoder(path: str, remembered: int) -> Encoder:
    """The encoder of this Python worker, which later tasks use again."""
    return Encoder(path, remembered)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, mapping local files into memory."""
    store, path = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path


def batch_schema(length: int, kind: str) -> pa.Schema:
    return pa.schema({"ids": pa.list_(pa.from_numpy_dtype(np.dtype(kind)), length), "mask": pa.list_(pa.bool_(), length),
                      "doc_ids": pa.list_(pa.int64()), "ends": pa.list_(pa.int32())})


def as_batch(ids: np.ndarray, ended: list[tuple[int | None, int]], length: int, schema: pa.Schema) -> pa.RecordBatch:
    """``ids`` in sequences; ``ended`` has the documents' ids and the positions behind them."""
    count = -(-len(ids) // length)
    mask = np.arange(count * length) < len(ids)
    ids = np.pad(ids, (0, count * length - len(ids)))
    ends = np.array([end for _, end in ended], np.int64)
    cuts = np.searchsorted(ends, np.arange(count + 1) * length, side="right").astype(np.int32)
    offsets = pa.array(cuts)
    return pa.record_batch([
        pa.FixedSizeListArray.from_arrays(pa.array(ids), length), pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        pa.ListArray.from_arrays(offsets, pa.array([doc for doc, _ in ended], pa.int64())),
        pa.ListArray.from_arrays(offsets, pa.array((ends - 1) % length + 1, pa.int32()))], schema=schema)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, length: int = 2048, end_id: int = 0,
                      remembered: int = 100_000) -> DataFrame:
    """Write the corpus under ``folder``; returns ``part, path, n_tokens, n_documents`` of each file, in order of ``part``.

    A Python worker remembers up to twice ``remembered`` encoded words, and twice as many pieces of words: more take
    memory and save time.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file, remembered)
        schema, writer, total, rows = batch_schema(length, encode.kind), None, 0, 0
        held: list[np.ndarray] = []
        ended: list[tuple[int | None, int]] = []
        size, full = 0, BATCH * length
        end = np.array([end_id], encode.kind)
        store, root = open_folder(folder)
        path = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for doc, text in zip(batch["doc_id"].array, batch["text"]):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{path}")
                    writer = pa.ipc.new_file(sink, schema)
                ids = encode.encode(text or "")
                held += [ids, end]
                size += len(ids) + 1
                total += len(ids) + 1
                rows += 1
                ended.append((None if pd.isna(doc) else int(doc), size))
                if size >= full:
                    ids = np.concatenate(held)
                    while len(ids) >= full:
                        writer.write_batch(as_batch(ids[:full], [x for x in ended if x[1] <= full], length, schema))
                        ids, ended = ids[full:], [(doc, at - full) for doc, at in ended if at > full]
                    held, size = [ids], len(ids)
        if writer is not None:
            if size:
                writer.write_batch(as_batch(np.concatenate(held), ended, length, schema))
            writer.close()
            sink.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{path}"],
                                "n_tokens": [total], "n_documents": [rows]})

    order = [F.col("doc_id"), F.col("order")]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("order"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return cut_lineage(rows.mapInPandas(write, "part long, path string, n_tokens long, n_documents long"), "token-files")


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the mask of one sequence of a file; only that sequence is read."""
    store, path = open_folder(path)
    reader = pa.ipc.open_file(store.open_input_file(path))
    row = reader.get_batch(number // BATCH)[number % BATCH:number % BATCH + 1]
    return (row["ids"].flatten().to_numpy(), row["mask"].flatten().to_numpy(zero_copy_only=False))


def read_documents(path: str) -> Iterator[tuple[list[int | None], list[int], list[int]]]:
    """For each batch of a file, its ended documents: their ids, numbers of ids, and CRC-32 of the ids in 32 bits."""
    store, path = open_folder(path)
    reader = pa.ipc.open_file(store.open_input_file(path))
    count = check = 0
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        ids, length = batch["ids"].flatten().to_numpy().astype("<u4"), batch["ids"].type.list_size
        sequence = np.repeat(np.arange(batch.num_rows), np.diff(batch["ends"].offsets.to_numpy()))
        ends = batch["ends"].flatten().to_numpy() + sequence * length
        counts, checks, at = [], [], 0
        for end in ends.tolist():
            counts.append(count + end - at)
            checks.append(zlib.crc32(ids[at:end], check))
            count = check = 0
            at = end
        rest = ids[at:]
        count, check = count + len(rest), zlib.crc32(rest, check)
        yield batch["doc_ids"].flatten().to_pylist(), counts, checks


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files that ``write_token_files`` listed.

    ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["before"]):
                for docs, counts, checks in read_documents(path):
                    ends = start + np.cumsum(np.array(counts, np.int64))
                    yield pd.DataFrame({"doc_id": pd.array(docs, "Int64"), "start": ends - np.array(counts, np.int64),
                                        "n_tokens": counts, "ids_crc32": checks})
                    start = int(ends[-1]) if len(ends) else start

    placed = files.selectExpr("path", "sum(n_tokens) over (order by part) - n_tokens as before")
    count = max(1, files.count())
    return placed.repartition(count).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
