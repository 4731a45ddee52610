"""Token ids of a corpus as flat binary files.

Format of a folder: every part has ``<name>.ids`` (unsigned little-endian
integers, 16 bits wide if the vocabulary allows it, else 32),
``<name>.offsets`` (signed 64-bit, one more than documents, in ids from the
part's start) and ``<name>.keys`` (document keys as an Arrow stream).  The
table ``manifest`` lists the parts in key order with ``base``, the number of
ids in all parts before.  ``base`` plus a document's offset is its position in
the corpus.  Files are opened by memory map where the folder is mounted, and
read whole through Arrow's file systems elsewhere.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmstack.llm.common import free_name, read_table, worker_table
from filmstack.session import ship_package, work_area

END_OF_TEXT = 1
#: A Latin word with at most one closing mark: lower case and one model call
#: give its ids.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_MANIFEST = "part int, name string, n_docs long, n_tokens long, width int"


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes with: printable
    bytes stand for themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Token ids of words between ASCII white space, as little-endian bytes.

    The tokenizer never joins text across white space, so the ids of a text
    are those of its words in a row.  Words are encoded on first sight and
    kept up to ``most`` entries; rarer words are encoded each time."""

    def __init__(self, model_file: str, most: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(model_file)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.most = most
        self.stems: dict[str, bytes] = {}
        self.letters = _byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := _PLAIN.fullmatch(text):
            ids = self._stem(plain[1].lower())
            if plain[2]:
                ids += self._stem(plain[2])
        else:
            ids = self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) < self.most and len(word) < 64:
            self[word] = ids
        return ids

    def _stem(self, stem: str) -> bytes:
        ids = self.stems.get(stem)
        if ids is None:
            spelled = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.letters)
            ids = self._pack([t.id for t in self.tokenizer.model.tokenize(spelled)])
            if len(self.stems) < self.most and len(stem) < 64:
                self.stems[stem] = ids
        return ids

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


word_ids = partial(worker_table, WordIds)


def _write(batches: Iterator[pa.RecordBatch], folder: str, model_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Writes one part; a new name for every attempt keeps retries apart."""
    store, root = pafs.FileSystem.from_uri(folder)
    part, words = TaskContext.get().partitionId(), word_ids(model_file)
    name, end = f"part-{part:06d}-{uuid.uuid4().hex}", np.array([end_id], f"<u{words.width}").tobytes()
    docs = at = 0
    files: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = pa.RecordBatch.from_arrays([batch.column(0)], names=["key"])
        if not files:
            store.create_dir(root, recursive=True)
            files = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "offsets", "keys")]
            files[1].write(np.zeros(1, "<i8").tobytes())
            files.append(pa.ipc.new_stream(files[2], keys.schema))
        ends = []
        for text in batch.column(1):
            ids = words.text(text.as_py()) + end
            files[0].write(ids)
            at += len(ids) // words.width
            ends.append(at)
        files[1].write(np.array(ends, "<i8").tobytes())
        files[3].write_batch(keys)
        docs += len(ends)
    for file in reversed(files):
        file.close()
    if docs:
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "name": [name], "n_docs": [docs], "n_tokens": [at],
             "width": pa.array([words.width], pa.int32())}
        )


def write_token_files(
    docs: DataFrame, folder: str, model_file: str, key: str = "doc_id", text: str = "text", end_id: int = END_OF_TEXT
) -> DataFrame:
    """Encodes every text, appends ``end_id`` and writes the ids to ``folder``
    in ascending order of ``key`` (nulls first).  Returns the manifest.

    A null text counts as empty and gives the end id alone.  Rows that share a
    key are all written, in no set order among themselves; they may spread over
    several parts, so a frequent key does not fill one task.  An empty table
    gives an empty manifest."""
    spark, tie = docs.sparkSession, free_name(docs, "_row")
    ship_package(spark)
    ordered = docs.select(key, text, F.monotonically_increasing_id().alias(tie))
    ordered = ordered.repartitionByRange(key, tie).sortWithinPartitions(key, tie).select(key, text)
    # One row per part comes to the driver.
    parts = sorted(
        ordered.mapInArrow(partial(_write, folder=folder, model_file=model_file, end_id=end_id), _MANIFEST).collect()
    )
    bases = [0, *accumulate(p["n_tokens"] for p in parts)]
    rows = [(*p, base) for p, base in zip(parts, bases, strict=False)]
    spark.createDataFrame(rows, f"{_MANIFEST}, base long").coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _open(store: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = pafs.FileSystem.from_uri(folder)
    for part in (row for batch in batches for row in batch.to_pylist()):
        path = f"{root}/{part['name']}"
        ids, offsets = _open(store, f"{path}.ids", f"<u{part['width']}"), _open(store, f"{path}.offsets", "<i8")
        first = 0
        with store.open_input_stream(f"{path}.keys") as file:
            for keys in pa.ipc.open_stream(file):
                ends = offsets[first : first + keys.num_rows + 1]
                first += keys.num_rows
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys.column(0), pa.array(ends[:-1] + part["base"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )


def read_token_files(manifest: DataFrame, folder: str, key: T.StructField) -> DataFrame:
    """One row per document from the files: its key, where its ids start in
    the corpus, how many they are, and the CRC-32 of the ids as 32-bit
    integers."""
    schema = T.StructType([key]).add("start", "long").add("n_tokens", "long").add("ids_crc32", "long")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(partial(_read, folder=folder), schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back."""
    docs = read_table(spark, root, "documents")
    folder = work_area(spark, "token-files")
    manifest = write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(manifest, folder, docs.schema["doc_id"])
