"""Cut long repeated strings out of texts, found with suffix arrays.

Every string of 400 bytes that starts at more than one place of the corpus is
removed wherever it stands.  Suffix arrays of parts of the corpus only show what
repeats within a part, so strings are dealt out such that equal ones meet:

1. Each string has an anchor, the run of 32 bytes in it with the least hash.
   Neighbouring strings mostly share theirs and form a segment.  Equal strings
   have equal anchors, so a segment whose anchor occurs once repeats nothing,
   and segments that are alike throughout repeat in full.
2. The texts of the other segments, one of each kind, are grouped by anchor and
   trimmed to what they can share on either side of it.  Each task sorts the
   suffixes of its groups (induced sorting) and computes their common prefixes;
   strings that share 400 bytes with a neighbour are repeated.
3. Segments of an anchor that has too many kinds for one task, as in a large group
   of near copies, are dealt out once more, one row per string.

Rows: NULL and empty texts, and texts below 400 bytes, lose nothing; repeated rows
are repeats of each other; a NULL id is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.spread import kept, mark_likely
from venue_analytics.llm.suffixes import common_prefixes, suffix_array
from venue_analytics.session import new_work_dir

LENGTH = 400
ANCHOR_BYTES = 32  # a power of two below the length
DEALT_TOGETHER = 1 << 23  # bytes of segments
SORTED_AT_ONCE = 1 << 20  # bytes of trimmed segments
MOST_KINDS = 4096  # segments of one anchor in a task, below a thousand bytes each
_BYTES_AT_ONCE = 1 << 22
_POSITION_BITS = 24

_SEGMENTS = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("strings", pa.int32()),
                       ("anchor", pa.int64()), ("content", pa.int64())])
_BYTE_HASHES = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], "u8")


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR_BYTES from each position on."""
    hashes, factor = _BYTE_HASHES[data], np.uint64(0x9E3779B97F4A7C15)
    for i in range(ANCHOR_BYTES.bit_length() - 1):
        hashes = hashes[:-(1 << i)] * factor + hashes[1 << i:]
        factor = np.uint64(int(factor) ** 2 & (1 << 64) - 1)
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:len(values) - width + reach], values[width - reach:])


def _segments_of(data: bytes, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments of texts that stand one after another: text, start in it, number of strings, anchor and content hash."""
    hashes = _anchor_hashes(np.frombuffer(data, "u1"))
    low = np.uint64((1 << _POSITION_BITS) - 1)
    anchors = _least(hashes & ~low | np.arange(len(hashes), dtype="u8"), length - ANCHOR_BYTES + 1) & low
    ends = np.cumsum(sizes)
    strings = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), strings)
    at = np.arange(len(text)) + np.repeat(ends - sizes - np.cumsum(strings) + strings, strings)
    anchors = anchors[at]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
    counts = np.diff(np.r_[first, len(text)])
    view = memoryview(data)
    content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(at[first], at[first] + counts + length - 1)), "u8", len(first))
    return text[first], at[first] - (ends - sizes)[text[first]], counts, hashes[anchors[first]], content


def _segment_rows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(ids: list[int], keys: list[int], starts: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text, start, strings, anchor, content = _segments_of(b"".join(texts), np.array([len(t) for t in texts]), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids)[text]), pa.array(np.array(keys)[text]), pa.array((start + np.array(starts)[text]).astype("i4")),
             pa.array(strings.astype("i4")), pa.array(anchor.view("i8")), pa.array(content.view("i8"))], schema=_SEGMENTS)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, starts, texts, size = [], [], [], [], 0
        for batch in batches:
            for doc_id, key, text in zip(*[batch[c] for c in ("doc_id", "text_key", "text")]):
                text = text.as_py()
                for start in range(0, len(text) - length + 1, _BYTES_AT_ONCE):  # pieces share no string, but bytes
                    texts.append(text[start:start + _BYTES_AT_ONCE + length - 1])
                    ids.append(doc_id.as_py())
                    keys.append(key.as_py())
                    starts.append(start)
                    size += len(texts[-1])
                    if size > _BYTES_AT_ONCE:
                        yield rows(ids, keys, starts, texts)
                        ids, keys, starts, texts, size = [], [], [], [], 0
        if texts:
            yield rows(ids, keys, starts, texts)

    return segments


def _runs(groups: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring places: their group, first and last place.  Rows must be in order."""
    new = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (places[1:] != places[:-1] + 1)][:len(groups)])
    last = np.r_[new[1:], len(groups)][:len(new)] - 1
    return groups[new], places[new], places[last]


def _most_shared(parts: list[bytes]) -> list[int]:
    """How many leading bytes each part shares with any other."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    most = [0] * len(parts)
    for i, j in zip(order, order[1:]):
        a, b = parts[i], parts[j]
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        most[i], most[j] = max(most[i], low), max(most[j], low)
    return most


def _trimmed(anchors: np.ndarray, segments: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Row, offset and bytes of what each segment may share with others of its anchor.  Rows are in order of anchors."""
    row = np.repeat(np.arange(len(segments)), [len(s) for s in segments])
    hashes = _anchor_hashes(np.frombuffer(b"".join(segments), "u1"))
    hits = np.flatnonzero(hashes == anchors.view("u8")[row[:len(hashes)]])
    rows, first = np.unique(row[hits], return_index=True)
    at = (hits[first] - np.searchsorted(row, rows)).tolist()
    cuts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True]).tolist()
    for a, b in zip(cuts, cuts[1:]):
        left = _most_shared([s[:i][::-1] for s, i in zip(segments[a:b], at[a:b])])
        right = _most_shared([s[i:] for s, i in zip(segments[a:b], at[a:b])])
        for i, before, after in zip(range(a, b), left, right):
            if before + after >= length:
                yield i, at[i] - before, segments[i][at[i] - before:at[i] + after]


def _equal_strings(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that stand in several segments (segment, first and last place), by their suffix array."""
    sizes = np.array([len(s) + 1 for s in segments])
    # bytes of UTF-8 are below 0xF8, so 0 can end the text and 1 each segment
    text = np.append(np.frombuffer(b"\xff".join(segments) + b"\xff", "u1") + np.uint8(2), np.uint8(0))
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < length)
    often = np.zeros(len(text), bool)
    often[order] = np.bincount(group)[group] > 1
    segment = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(segment)) - (np.cumsum(sizes) - sizes)[segment]
    whole = often[:-1] & (place + length < sizes[segment])  # does not reach into the next segment
    return _runs(segment[whole], place[whole])


def _repeated_in_group(length: int) -> Callable[[pa.Table], pa.Table]:
    def repeated(group: pa.Table) -> pa.Table:
        group = group.sort_by("anchor")
        anchors, out, waiting, size = group["anchor"].to_numpy(), [], [], 0

        def search() -> None:
            segment, first, last = _equal_strings([s for _, _, s in waiting], length)
            rows, offsets = np.array([w[:2] for w in waiting]).T
            out.append((rows[segment], first + offsets[segment], last + offsets[segment]))

        for trimmed in _trimmed(anchors, group["bytes"].to_pylist(), length):
            if size > SORTED_AT_ONCE and anchors[trimmed[0]] != anchors[waiting[-1][0]]:
                search()
                waiting, size = [], 0
            waiting.append(trimmed)
            size += len(trimmed[2])
        if waiting:
            search()
        rows, first, last = (np.concatenate(c) for c in zip(*out)) if out else np.zeros((3, 0), "i8")
        rows = pa.array(rows)
        return pa.table({"anchor": group["anchor"].take(rows), "content": group["content"].take(rows), "first": first, "last": last})

    return repeated


def _single_strings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(*[batch[c].to_pylist() for c in ("anchor", "content", "bytes")]):
                view, n = memoryview(text), len(text) - length + 1
                digests = [xxhash.xxh3_128_digest(view[i:i + length]) for i in range(n)]
                yield pa.RecordBatch.from_pydict({"anchor": [anchor] * n, "content": [content] * n, "place": range(n), "string": digests})

    return strings


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a compressed table in the shared work folder, to go on from there."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of all strings of ``length`` bytes that start anywhere else too: doc_id, text_key, first and last start."""
    folder = new_work_dir(docs.sparkSession, "repeats")
    texts = docs.select(*_keys(id_col, text_col), F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") >= length)
    segments = _written(texts.mapInArrow(
        _segment_rows(length), "doc_id long, text_key long, start int, strings int, anchor long, content long"), folder, "segments")
    anchors = _written(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") == F.max("content")).alias("alike"))
                       .where("n > 1").drop("n"), folder, "anchors")
    shared = _written(segments.join(anchors, "anchor"), folder, "shared")

    mixed = shared.where("not alike")
    kinds = _written(mixed.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "strings")).alias("at")), folder, "kinds")
    crowded = kept(kinds.groupBy("anchor").count().where(F.col("count") > MOST_KINDS).select("anchor"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        """anchor, content and bytes of one segment of each kind."""
        segment = F.struct("anchor", "content", "at.start", "at.strings")
        by_text = wanted.groupBy("at.doc_id", "at.text_key").agg(F.collect_list(segment).alias("segments"))
        likely = mark_likely(texts, F.col("text_key"), wanted.select("at.text_key"), "likely").where("likely")
        cut = F.transform("segments", lambda s: F.struct(
            s["anchor"].alias("anchor"), s["content"].alias("content"),
            F.substring(F.col("text"), s["start"] + 1, s["strings"] + (length - 1)).alias("bytes")))
        return likely.join(by_text, ["doc_id", "text_key"]).select(F.inline(cut))

    slots = 1 + kinds.count() * 2 * length // DEALT_TOGETHER
    found = (texts_of(kinds.join(crowded, "anchor", "left_anti")).withColumn("slot", F.pmod("anchor", F.lit(slots))).groupBy("slot")
             .applyInArrow(_repeated_in_group(length), "anchor long, content long, first long, last long"))
    if not crowded.isEmpty():
        single = kept(texts_of(kinds.join(crowded, "anchor", "left_semi")).distinct().mapInArrow(
            _single_strings(length), "anchor long, content long, place long, string binary"))
        often = single.groupBy("string").count().where("count > 1").select("string")
        found = found.unionByName(single.join(often, "string").select(
            "anchor", "content", F.col("place").alias("first"), F.col("place").alias("last")))
    found = found.unionByName(kinds.where("copies > 1").select(
        "anchor", "content", F.lit(0).cast("long").alias("first"), (F.col("at.strings") - 1).cast("long").alias("last")))

    places = mixed.join(found, ["anchor", "content"]).select(
        "doc_id", "text_key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return places.unionByName(shared.where("alike").select(
        "doc_id", "text_key", F.col("start").cast("long").alias("first"), (F.col("start") + F.col("strings") - 1).cast("long").alias("last")))


def _keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Rows are known by id and text; rows equal in both lose the same bytes."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc_id"), F.xxhash64(text_col).alias("text_key")


def cut_out(text: bytes, first: np.ndarray, last: np.ndarray, length: int = LENGTH) -> tuple[bytes, int]:
    """``text`` without the strings that start at first..last, and the number of runs removed."""
    if not len(first):
        return text, 0
    order = np.argsort(first)
    starts, ends = first[order], np.maximum.accumulate(last[order] + length)
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    ends = ends[np.r_[new[1:] - 1, len(ends) - 1]]
    kept_from, kept_to = np.r_[0, ends], np.r_[starts[new], len(text)]
    return b"".join([text[a:b] for a, b in zip(kept_from, kept_to)]), len(new)


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, kept (the bytes that stay, which may cut characters) and n_spans (runs removed)."""

    @F.pandas_udf("kept binary, n_spans long")
    def cut(texts: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_out(t, a, b, length) for t, a, b in zip(texts, first, last)], columns=["kept", "n_spans"])

    runs = kept(repeated_strings(docs, length, id_col, text_col).groupBy("doc_id", "text_key")
                .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), *_keys(id_col, text_col), text.alias("text"))
    rows = mark_likely(rows, F.col("text_key"), runs.select("text_key"), "likely")
    whole = F.struct(F.col("text").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    joined = rows.where("likely").join(runs, ["doc_id", "text_key"], "left")
    none = F.array().cast("array<long>")
    done = rows.where("not likely").withColumn("done", whole).select("id", "text", "done").unionByName(
        joined.withColumn("done", cut("text", F.coalesce("first", none), F.coalesce("last", none))).select("id", "text", "done"))
    return done.select(F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), "done.*")
