"""Token ids of documents in a compact binary table.

Each row of the table is a block of whole documents, in ascending ``doc_id``:

* ``packed``: the ids, each in the fewest bits that hold any id of the
  vocabulary, lowest bit first
* ``bits``: that width; ``lengths`` and ``doc_ids``: the documents in the block
* ``part, first``: the file's number, and how many ids of the file come before

The width is fixed, so the id at any offset is found by multiplication and numpy
unpacks a range at once. The blocks lie in Parquet files, which any storage that
Spark writes to can hold, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

BLOCK_IDS = 1 << 18  # a block ends with the document that reaches this
_KNOWN_WORDS = 400_000  # of each of two generations
_PIECE = 1 << 20
_SPACE = re.compile(rb"[ \t\n\v\f\r]")
# Some capitals join with the mark after them in lower case only. Marks that join start with these bytes.
_MARKED = re.compile(rb"[A-Z][\xcc-\xff]")
_UNMARKED = re.compile(rb"[A-Z]+(?![\xcc-\xff])")

_BLOCK = ("part int, first long, bits int, doc_ids array<long>, lengths array<long>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits an id, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    flags = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(flags.astype(np.uint8).reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, n: int) -> np.ndarray:
    """The ``n`` ids from offset ``start``, read without the rest of the block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", n, start * bits // 8).astype(np.uint32)
    first = start * bits
    part = np.frombuffer(packed, np.uint8)[first // 8:(first + n * bits + 7) // 8]
    flags = np.unpackbits(part, bitorder="little")[first % 8:][:n * bits].reshape(n, bits)
    return flags.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen.

    Right for vocabularies whose tokens never cross white space. Where the
    tokenizer ignores case, or never joins a letter with the stop after it, words
    are remembered in lower case, and those of small letters are joined with the ids of
    the stop after them. A capital with a combining
    mark stays as written, as the tokenizer may compose the two before it changes case.
    New words of small letters skip normalisation and splitting, if the tokenizer
    changes nothing in them there.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges_only = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None, "pre_tokenizer": None}))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        letters = "abcdefghijklmnopqrstuvwxyz"
        self.ignores_case = all(self._ids([c.upper(), f"x{c.upper()}"]) == self._ids([c, f"x{c}"]) for c in letters)
        self.parts_stops = all(self._ids([f"{c}.", f"{c},x", f"{c}.."]) == self._ids([f"{c} .", f"{c} ,x", f"{c} .."]) for c in letters)
        samples = [*letters, *(a + b for a in letters for b in letters), letters]
        self.keeps_letters = self._ids(samples) == self._ids(samples, self.merges_only)

    def _ids(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, words: set[bytes]) -> None:
        """Make sure that all ``words`` are known; words long unused are forgotten."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > _KNOWN_WORDS:
            self.known, self.older, new = {}, self.known, list(words)
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.known]
        stopped = [w for w in new if w[-1] in b".," and w[:-1].isalpha() and w.islower()] if self.parts_stops else []
        if stopped:
            new = [w for w in {*new, *(w[:-1] for w in stopped), b".", b","}.difference(stopped) if w not in self.known]
        plain = [w for w in new if w.isalpha() and w.islower()] if self.keeps_letters else []
        self.known.update(zip(plain, self._ids([w.decode() for w in plain], self.merges_only)))
        other = [w for w in new if w not in self.known]
        self.known.update(zip(other, self._ids([w.decode() for w in other])))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1:]]) for w in stopped)

    def encode(self, text: str) -> np.ndarray:
        data, out, at = text.encode(), [], 0
        if not any(token in text for token in self.special):  # those are matched as they are written
            if self.ignores_case:
                marked = len(data) > len(text) and _MARKED.search(data)
                data = _UNMARKED.sub(lambda m: m[0].lower(), data) if marked else data.lower()
        while at < len(data):
            end = at + _PIECE
            gap = _SPACE.search(data, end) if end < len(data) else None
            end = gap.start() if gap else len(data)
            words = data[at:end].split()  # at ASCII white space, as these are bytes
            self._learn(set(words))
            out.append(b"".join(map(self.known.__getitem__, words)))
            at = end
        return np.frombuffer(b"".join(out), np.uint32)


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text, with ``end_id`` after each document, and write the blocks to ``folder``.

    A null text has the end id alone. Rows of one ``doc_id`` follow one another,
    ordered by text hash; a null ``doc_id`` comes first.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    size = Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True)
    bits = max(size - 1, end_id, 1).bit_length()
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([bits], pa.int32()),
                pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                pa.array([pack(np.concatenate(texts), bits)], pa.binary())],
                names=["part", "first", "bits", "doc_ids", "lengths", "packed"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id))
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    first += size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield block()

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(blocks, _BLOCK).write.option("compression", "none").parquet(folder))


def read_token_files(spark: SparkSession, folder: str, column: str, kind: pa.DataType,
                     of: Callable[[np.ndarray], object]) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``column``, which is ``of`` the document's ids.

    ``start`` counts the ids of all documents before. ``of`` gets an array of
    unsigned 32-bit ids and returns a value of the Arrow type ``kind``, long or
    a list of long.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                ids = unpack(row["packed"], row["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"]), pa.array(row["lengths"], pa.int64()),
                    pa.array([of(ids[a:b]) for a, b in zip(starts, ends)], kind)],
                    names=["part", "doc_id", "at", "n_tokens", column])

    schema = f"part int, doc_id long, at long, n_tokens long, {column} {'long' if kind == pa.int64() else 'array<long>'}"
    blocks = spark.read.schema(_BLOCK).parquet(folder)
    rows = blocks.mapInArrow(documents, schema)
    # One row a file: the ids of all files before it.
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    files = stored(sizes.groupBy("part").agg(F.sum("n").alias("n")), "file-sizes") \
        .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    return rows.join(files.select("part", "before"), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", column)
