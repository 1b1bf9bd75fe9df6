"""Token ids of documents in compact binary files with access to single documents.

A folder of token files holds ``dictionary.zdict``, files ``ids-*.tok`` and the
table ``manifest``.  Each file holds consecutive documents in order of id:

    "TOKS", format version, bytes per id (2 or 4)     6 bytes
    SHA-256 of the dictionary                         32 bytes
    one zstandard frame per document                  the ids, little-endian
    index: arrays of id, has id, offset, ids          int64, uint8, uint64, uint32
    offset of the index, number of documents          2 x uint64

The dictionary is trained on serialised id arrays of a bounded sample, which is
what makes frames of short documents small.  A file is written under a name of
its own and listed in the manifest only when it is complete, so a task that ran
twice leaves nothing that is read.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import slices
from tessera.session import new_path
from tessera.tables import load

MAGIC = b"TOKS\x01"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2                     # appended to every document
DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCS = 1_000        # documents the dictionary is trained on, at most
LEVEL = 3
CACHED_PIECES = 1_000_000       # encoded pieces of text that a worker remembers
PIECES_AT_ONCE = 1_000
INDEX = (("id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("count", "<u4"))

_TWO_SPACES = re.compile(r"\s\s")
_ENDINGS = frozenset(",.;:!?")
_PIECE_END = re.compile(r"(?<=\S)(?=[ \n])")


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces.

    The byte-level tokenizer never joins a character with white space after it, so
    a text may be cut before every space that follows another character, and a
    piece always has the same ids.  A text that spells out one of the tokenizer's added
    tokens (such as an end-of-text mark) is encoded whole, as the tokenizer cuts it there.
    """

    _made: dict[str, PieceEncoder] = {}

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = "<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        self.end = np.array([end_id], self.kind).tobytes()
        self.known: dict[str, bytes] = {}
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)    # tokens that begin with a space or line break
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in "\u0120\u010a"]] = True

    @classmethod
    def get(cls, path: str, end_id: int) -> PieceEncoder:
        """One encoder per worker process, kept between tasks."""
        key = f"{path}:{end_id}"
        if key not in cls._made:
            cls._made[key] = cls(path, end_id)
        return cls._made[key]

    @staticmethod
    def pieces(text: str) -> list[str]:
        if "\0" in text or _TWO_SPACES.search(text) or text[-1:].isspace():
            return _PIECE_END.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialised ids of each text, with the end id."""
        marked = {i for i, text in enumerate(texts) if any(token in text for token in self.added)}
        cut = [[] if i in marked else self.pieces(text) for i, text in enumerate(texts)]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = set().union(*cut).difference(self.known)
        ended = [p for p in new if p[-1:] in _ENDINGS and p[-2:-1].isalnum()]     # the tokenizer always cuts before such an ending
        self._learn(list(new.difference(ended).union((p[:-1] for p in ended), _ENDINGS).difference(self.known)))
        self.known.update((p, self.known[p[:-1]] + self.known[p[-1]]) for p in ended)
        whole = {i: np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, self.kind).tobytes() for i in marked}
        return [whole.get(i, b"") + b"".join(map(self.known.__getitem__, p)) + self.end for i, p in enumerate(cut)]

    def _learn(self, new: list[str]) -> None:
        """Encode pieces, many in one text: each starts with the text's only space or break, and so with a token of that kind."""
        plain = [p for p in new if p[:1] in (" ", "\n") and p[1:2].strip() and " " not in p[1:] and "\n" not in p[1:] and not p[-1].isspace()]
        groups = [plain[i:i + PIECES_AT_ONCE] for i in range(0, len(plain), PIECES_AT_ONCE)]
        for group, got in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(got.ids, self.kind)
            first = np.flatnonzero(self.opens[ids])
            if len(first) == len(group):
                data, bounds = ids.tobytes(), (np.append(first, len(ids)) * ids.itemsize).tolist()
                self.known.update(zip(group, map(data.__getitem__, map(slice, bounds[:-1], bounds[1:]))))
        rest = [p for p in new if p not in self.known]
        for piece, got in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[piece] = np.array(got.ids, self.kind).tobytes()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = END_ID, rows: int = DICTIONARY_DOCS) -> bytes:
    """A zstandard dictionary for id arrays, from up to ``rows`` documents; empty if there is too little to learn."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.get(tokenizer, end_id)
        for piece in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(encoder.encode(piece.column("text").to_pylist()), pa.binary())], ["ids"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    texts = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text")
    samples = sorted(row.ids for row in texts.mapInArrow(encode, "ids binary").toLocalIterator())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(s[:1 << 17]) for s in samples]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids to ``folder`` in ascending order of ``doc_id``; returns the manifest.

    A null text is an empty one: its document holds the end id alone.  Rows without
    an id come first; rows that share one follow each other in an order set by their text.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer, end_id)
    store, path = _open(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/dictionary.zdict") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.get(tokenizer, end_id)
        squeeze = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name, store_path = f"ids-{uuid.uuid4().hex}.tok", _open(folder)
        rows: dict[str, list] = {c: [] for c, _ in INDEX}
        with store_path[0].open_output_stream(f"{store_path[1]}/{name}") as out:
            out.write(MAGIC + bytes([int(encoder.kind[-1])]) + hashlib.sha256(dictionary).digest())
            for piece in slices(batches):
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), encoder.encode(piece.column("text").to_pylist())):
                    for column, value in zip(rows.values(), (doc_id or 0, doc_id is not None, out.tell(), len(ids) // int(encoder.kind[-1]))):
                        column.append(value)
                    out.write(squeeze.compress(ids))
            at = out.tell()
            for column, kind in INDEX:
                out.write(np.array(rows[column], kind).tobytes())
            out.write(struct.pack("<QQ", at, len(rows["id"])))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name], "n_docs": [len(rows["id"])], "n_tokens": [sum(rows["count"])]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # ids set the ranges; the hash splits rows that share one, and unlike texts it is small in the sampled bounds
    ordered = docs.withColumn("hash", F.xxhash64("text")).repartitionByRange(parts, "doc_id", "hash").sortWithinPartitions("doc_id", "hash", "text")
    ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, uri: str, dictionary: bytes):
        store, path = _open(uri)
        self.file = store.open_input_file(path)
        head = self.file.read_at(38, 0)
        if head[:5] != MAGIC or head[6:] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri}: not a token file of this dictionary")
        self.kind = f"<u{head[5]}"
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        end = self.file.size() - 16
        at, n = struct.unpack("<QQ", self.file.read_at(16, end))
        self.index, stop = {}, at
        for column, kind in INDEX:
            size = np.dtype(kind).itemsize * n
            self.index[column] = np.frombuffer(self.file.read_at(size, stop), kind)
            stop += size
        self.bounds = np.append(self.index["offset"], np.uint64(at)).astype(int)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def ids(self, i: int) -> np.ndarray:
        """Token ids of the file's document number ``i``."""
        frame = self.file.read_at(int(self.bounds[i + 1] - self.bounds[i]), int(self.bounds[i]))
        return np.frombuffer(self.unpack.decompress(frame), self.kind)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files of ``folder``.

    ``start`` is the number of ids before the document's own; ``ids_crc32`` covers the
    ids as little-endian 32-bit numbers.  ``ids`` is left out unless ``with_ids``.
    """
    store, path = _open(folder)
    with store.open_input_stream(f"{path}/dictionary.zdict") as file:
        dictionary = file.read()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((n, s) for batch in batches for n, s in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist())):
            file = TokenFile(f"{folder}/{name}", dictionary)
            starts = start + np.append(0, np.cumsum(file.index["count"].astype(np.int64)))
            for i in range(0, len(file), 500):
                rows = range(i, min(i + 500, len(file)))
                ids = [file.ids(j).astype("<u4") for j in rows]
                columns = [pa.array(file.index["id"][rows.start:rows.stop], mask=file.index["has_id"][rows.start:rows.stop] == 0),
                           pa.array(starts[rows.start:rows.stop]), pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)    # one row per file
    files = spark.read.parquet(f"{folder}/manifest").where("n_docs > 0")
    files = files.select("part", "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    files = files.repartitionById(int(spark.conf.get("spark.sql.shuffle.partitions")), F.col("part").cast("int"))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def token_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report, from the files, where each one's ids are and their checksum."""
    out = new_path(spark, "tokens")
    write_token_files(load(spark, folder, "documents"), out, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, out, with_ids=False)
