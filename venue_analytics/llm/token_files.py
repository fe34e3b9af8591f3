"""Write token ids as flat binary files that can be memory-mapped, and read them back.

The corpus is sorted by document id.  Each partition writes three files:

* ``<name>.tokens``: the ids of all its documents, one after the other, as
  little-endian unsigned 16-bit integers (32-bit for larger vocabularies);
* ``<name>.offsets``: n + 1 little-endian 64-bit positions, in ids, where its
  n documents start and the last one ends;
* ``<name>.documents``: the n document ids as little-endian signed 64-bit
  integers (the least value stands for NULL).

A manifest row names the files of each partition and its ``base``: the ids in
all partitions before it, from a prefix sum.  A document's place in the whole
corpus is the base plus its offset.

Every attempt of a task writes under a new name and only the attempt that
succeeds enters the manifest, so a lost executor leaves no wrong data.  The
folder must be one that all machines mount.

Rows: NULL and empty texts hold only the end id; a NULL document id sorts
first; repeated rows are written each; an empty table gives an empty manifest.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from venue_analytics.llm.spread import kept

REMEMBERED_PARTS = 1_000_000
LONGEST_REMEMBERED = 64
NULL_ID = np.iinfo("int64").min
# The pre-tokenizer always ends a token before a single space between two visible characters.
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
# Letters whose class no Unicode version changes, and the texts that hold nothing but them and visible ASCII.
_LETTERS = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_COMMON = re.compile(f"[\n -~{_LETTERS}]*")
# The pre-tokens that byte-level tokenizers make of such texts.
_PIECES = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\\s0-9{_LETTERS}]+|\\s+(?!\\S)|\\s+")
_MANIFEST = pa.schema([("name", pa.string()), ("part", pa.int32()), ("width", pa.int32()),
                       ("n_documents", pa.int64()), ("n_tokens", pa.int64())])


class _PartIds(dict):
    """Packed token ids by part of a text; a part is encoded when it is first seen.

    Parts start and end where the pre-tokenizer always cuts.  In texts of common
    letters every pre-token is a part, which the tokenizer's model merges
    directly; other texts are cut before single spaces.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # special strings are matched across words, so texts that hold one are encoded whole
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        rules = json.loads(tokenizer_json)
        cuts = rules.get("pre_tokenizer") or {}
        self._byte_level = (rules["model"].get("type") == "BPE" and not rules.get("normalizer")
                            and cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True)
                            and not cuts.get("add_prefix_space", True))
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        common = filter(_COMMON.fullmatch, map(chr, range(0x250)))
        self._letters = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in common})

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _encode(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _parts(self, text: str) -> list[str]:
        common = self._byte_level and _COMMON.fullmatch(text)
        return _PIECES.findall(text) if common else _WORD_START.split(text)

    def __missing__(self, part: str) -> bytes:
        parts = self._parts(part)
        if len(parts) > 1:
            ids = b"".join(map(self.__getitem__, parts))
        elif self._byte_level and _COMMON.fullmatch(part):
            ids = self._packed([t.id for t in self._model.tokenize(part.translate(self._letters))])
        else:
            ids = self._encode(part)
        if len(self) < REMEMBERED_PARTS and len(part) <= LONGEST_REMEMBERED:
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return self._encode(text)
        return b"".join(map(self.__getitem__, self._parts(text)))


_encoders: dict[int, _PartIds] = {}


def _local(folder: str) -> str:
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {folder}")
    return unquote(url.path)


def _writer(folder: str, tokenizer_json: str, end_id: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    key = hash(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _encoders.get(key)
        if parts is None:
            parts = _encoders[key] = _PartIds(tokenizer_json)
        end = b"" if end_id is None else np.array([end_id], parts.dtype).tobytes()
        name, part, documents, position = uuid.uuid4().hex, None, 0, 0
        path = os.path.join(folder, name)
        with (open(f"{path}.tokens", "wb") as tokens, open(f"{path}.offsets", "wb") as offsets,
              open(f"{path}.documents", "wb") as ids):
            offsets.write(np.array([0], "<u8").tobytes())
            for batch in batches:
                if not batch.num_rows:
                    continue
                part = batch["part"][0].as_py()
                lengths = []
                for text in batch["text"]:
                    packed = parts.ids(text.as_py()) + end
                    tokens.write(packed)
                    lengths.append(len(packed) // parts.dtype.itemsize)
                ends = position + np.cumsum(lengths, dtype="u8")
                offsets.write(ends.astype("<u8").tobytes())
                ids.write(batch["doc_id"].to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                documents, position = documents + len(lengths), int(ends[-1])
        if documents:
            row = [name], [part], [parts.dtype.itemsize], [documents], [position]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, _MANIFEST.types)], schema=_MANIFEST)
        else:  # the three files of this very task hold nothing
            for kind in ("tokens", "offsets", "documents"):
                os.remove(f"{path}.{kind}")

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts, write them in order of ids under ``folder`` and return the manifest.

    ``end_id`` is appended to every document.  The tokenizer file (of the
    ``tokenizers`` library) is read here and travels with the job.
    """
    folder = _local(folder)
    os.makedirs(folder, exist_ok=True)
    with open(tokenizer_file, encoding="utf-8") as f:
        write = _writer(folder, f.read(), end_id)
    ordered = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NULL_ID))).alias("doc_id"),
                           F.coalesce(text_col, F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    manifest = kept(ordered.mapInArrow(write, from_arrow_schema(_MANIFEST)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document from the files: doc_id, start (in the whole corpus), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    folder = _local(folder)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for frame in frames for r in frame.itertuples()):
            path = os.path.join(folder, row.name)
            tokens = np.memmap(f"{path}.tokens", f"<u{row.width}", "r") if row.n_tokens else np.empty(0, "<u4")
            offsets = np.memmap(f"{path}.offsets", "<u8", "r").astype("i8")
            ids = np.memmap(f"{path}.documents", "<i8", "r")
            for first in range(0, len(ids), 10_000):
                cut = offsets[first:first + 10_001]
                checks = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(cut[:-1], cut[1:])]
                yield pd.DataFrame({"doc_id": ids[first:first + 10_000], "start": cut[:-1] + row.base,
                                    "n_tokens": np.diff(cut), "ids_crc32": checks})

    parts = manifest.repartition(max(1, manifest.count()), "part")
    back = parts.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return back.withColumn("doc_id", F.nullif("doc_id", F.lit(int(NULL_ID))))
