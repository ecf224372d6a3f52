"""Token files: the ids of many documents in one array, with compact document boundaries.

Each file holds the ids of a run of documents in ascending ``doc_id`` order.
Document boundaries and ids are increasing sequences, so both are stored as
Elias-Fano lists: about two bits a document above the low bits, with sampled
positions that find any boundary without reading the others.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import Texts, slices
from quarry.llm.tokens import ids_crc32, text_encoder, tokenizer_file
from quarry.session import new_version_path, ship_library, write_version

#: Every so many entries of an Elias-Fano list have the position of their high bit stored.
SAMPLE = 256
#: Ids read from a file at once.
READ_IDS = 1 << 22
MAGIC = b"TOKFILE1"


class EliasFano:
    """A sequence of whole numbers from 0 that never decreases, in near-minimal space."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.width, self.low, self.high, self.samples = count, width, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"), ones[::SAMPLE])

    def select(self, first: int, last: int) -> np.ndarray:
        """Entries ``first`` up to, not including, ``last``."""
        last = min(last, self.count)
        if first >= last:
            return np.zeros(0, np.int64)
        block, after = first // SAMPLE, (last - 1) // SAMPLE + 1
        begin = int(self.samples[block]) // 8
        end = int(self.samples[after]) // 8 + 1 if after < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[begin:end], bitorder="little")) + 8 * begin
        ones = ones[np.searchsorted(ones, self.samples[block]) :][first - block * SAMPLE : last - block * SAMPLE]
        high = ones - np.arange(first, last)
        if not self.width:
            return high
        bit = first * self.width
        bits = np.unpackbits(self.low[bit // 8 : (last * self.width + 7) // 8], bitorder="little")
        bits = bits[bit % 8 :][: (last - first) * self.width].reshape(-1, self.width)
        return (high << self.width) | (bits.astype(np.int64) << np.arange(self.width)).sum(axis=1)

    def to_bytes(self) -> bytes:
        head = struct.pack("<qqqqq", self.count, self.width, len(self.low), len(self.high), len(self.samples))
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, width, low, high, samples = struct.unpack_from("<qqqqq", data)
        parts = np.frombuffer(data, np.uint8, low + high, 40)
        return cls(count, width, parts[:low], parts[low:], np.frombuffer(data, "<i8", samples, 40 + low + high))


def write_token_file(folder: str, documents: Iterator[tuple[list, np.ndarray, np.ndarray]], id_bytes: int) -> tuple[str, int, int]:
    """Write one file; return its name, documents and ids.

    ``documents`` gives document ids (null ones first, then ascending), all
    their token ids, and the number of ids of each document.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.tok"
    keys, counts, total = [], [], 0
    with store.open_output_stream(f"{root}/{name}") as out:
        for ids, tokens, lengths in documents:
            out.write(tokens.astype(f"<u{id_bytes}").tobytes())
            keys += ids
            counts.append(lengths)
            total += len(tokens)
        known = np.array([k for k in keys if k is not None], np.int64)
        base = int(known[0]) if len(known) else 0
        ends = np.cumsum(np.concatenate(counts)) if counts else np.zeros(0, np.int64)
        parts = [EliasFano.encode(ends).to_bytes(), EliasFano.encode(known - base).to_bytes()]
        foot = json.dumps({"id_bytes": id_bytes, "ids": total, "unnamed": len(keys) - len(known), "first_id": base, "parts": [len(p) for p in parts]}).encode()
        out.write(b"".join([*parts, foot, struct.pack("<q", len(foot)), MAGIC]))
    return name, len(keys), total


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        length, magic = struct.unpack("<q8s", self.file.read_at(16, size - 16))
        if magic != MAGIC:
            raise ValueError(f"{path} isn't a token file")
        self.foot = json.loads(self.file.read_at(length, size - 16 - length))
        at = self.foot["ids"] * self.foot["id_bytes"]
        ends, keys = self.foot["parts"]
        self.ends = EliasFano.from_bytes(self.file.read_at(ends, at))
        self.keys = EliasFano.from_bytes(self.file.read_at(keys, at + ends))

    def __len__(self) -> int:
        return self.ends.count

    def bounds(self, first: int, last: int) -> np.ndarray:
        """Start of each document ``first`` .. ``last - 1`` and the end of the last one."""
        start = self.ends.select(first - 1, first) if first else np.zeros(1, np.int64)
        return np.r_[start, self.ends.select(first, last)]

    def doc_ids(self, first: int, last: int) -> list[int | None]:
        nameless = self.foot["unnamed"]
        known = self.keys.select(max(0, first - nameless), max(0, last - nameless)) + self.foot["first_id"]
        return [None] * (last - first - len(known)) + known.tolist()

    def tokens(self, start: int, end: int) -> np.ndarray:
        width = self.foot["id_bytes"]
        return np.frombuffer(self.file.read_at((end - start) * width, start * width), f"<u{width}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 4, partitions: int | None = None) -> DataFrame:
    """Encode ``text`` of all documents into token files under ``folder``; return one row a file.

    Files follow one another in ascending ``doc_id`` order, null ids first, and
    ``first`` is the number of ids in all files before. A null text is an empty
    one; each document ends with ``end_id``. A task that is run again writes
    a new file, and only the file of the attempt that counted is listed.
    """
    spark = docs.sparkSession
    ship_library(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = text_encoder(tokenizer)

        def encoded() -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
            for rows in slices(batches, limit=1 << 21):
                ids, before = encode(Texts(rows["text"]))
                yield rows["doc_id"].to_pylist(), np.insert(ids, before[1:], end_id), np.diff(before) + 1

        name, documents, ids = write_token_file(folder, encoded(), id_bytes)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "documents": [documents], "ids": [ids]})

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    files = write_version(rows.mapInArrow(write, "part long, path string, documents long, ids long"), "token_file_list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` among all ids, ``n_tokens``, ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file, at = TokenFile(row["path"]), 0
                while at < len(file):
                    bounds = file.bounds(at, at + 4096)
                    stop = max(1, int(np.searchsorted(bounds, bounds[0] + READ_IDS, "right")) - 1)
                    bounds = bounds[: stop + 1]
                    tokens, local = file.tokens(int(bounds[0]), int(bounds[-1])), bounds - bounds[0]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(file.doc_ids(at, at + stop), pa.int64()),
                            "start": bounds[:-1] + row["first"],
                            "n_tokens": np.diff(bounds),
                            "ids_crc32": pa.array([ids_crc32(tokens[a:b]) for a, b in zip(local[:-1], local[1:], strict=True)], pa.int64()),
                        }
                    )
                    at += stop

    spread = files.select("part", "path", "first").repartitionByRange(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files of 16-bit ids and read them back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_version_path(spark, "token_files")
    return read_token_files(write_token_files(docs, folder, tokenizer_file(), end_id=2, id_bytes=2))
