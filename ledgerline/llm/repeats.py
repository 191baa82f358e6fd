"""Removal of long repeated byte strings with suffix arrays built by induced sorting."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, stored, texts

#: Bytes hashed at each position to pick a window's anchor.
GRAM = 64
#: Bytes of text in one suffix array.
SHARD = 1 << 20
#: Differing passages with one anchor that meet in one suffix array; more are dealt into pairs of tiles.
TILE = 4000
#: Bytes of text cut into passages at a time.
CUT_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(3).integers(0, 2**64, 256, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    blocks = np.full((-(-len(x) // width), width), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[:len(x)] = x
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def passages(docs: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cut the strings of ``length`` bytes of each text into passages that share an anchor.

    A string's anchor is the 64 bytes in it whose hash is smallest, so equal
    strings have equal anchors wherever they stand.  Returns for each passage
    its document, first byte, number of bytes, the anchor's hash and the
    content's hash.
    """
    size = np.fromiter(map(len, docs), np.int64, len(docs))
    data = np.frombuffer(b"".join(docs), np.uint8)
    strings = np.maximum(size - length + 1, 0)
    if not strings.any():
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    room = 1 << (len(data) - 1).bit_length()
    power, inverse = _powers(room, _BASE), _powers(room, pow(_BASE, -1, 2**64))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[:len(data)], out=total[1:])
    gram = mixed((total[GRAM:] - total[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    low = np.uint64(room * 2 - 1)
    best = sliding_min((gram & ~low) | np.arange(len(gram), dtype=np.uint64), length - GRAM + 1)
    first = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(docs)), strings)
    start = np.arange(len(owner)) + np.repeat(first - (np.cumsum(strings) - strings), strings)
    anchor = (best[start] & low).astype(np.int64)
    turn = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(turn[1:], len(owner)) - 1
    begin, end = start[turn], start[last] + length
    content = mixed((total[end] - total[begin]) * inverse[begin]) + (end - begin).astype(np.uint64)
    return owner[turn], begin - first[owner[turn]], end - begin, gram[anchor[turn]].view(np.int64), content.view(np.int64)


def smaller_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it (the empty suffix is the smallest)."""
    step = np.append(np.sign(np.diff(text.astype(np.int16))), np.int16(-1))
    nearest = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(nearest[::-1])[::-1]] > 0


def induce(text: np.ndarray, smaller: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the sorted leftmost-smaller suffixes in ``order``.

    Buckets are filled as in a scan from left to right for the larger suffixes
    and from right to left for the smaller ones, a bucket's run at a time.
    """
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    array = np.empty(len(text), np.int64)
    seeds = np.split(order, np.cumsum(np.bincount(text[order], minlength=256))[:-1])

    def put(after: np.ndarray, kind: bool, edge: np.ndarray, step: int) -> None:
        before = after[after > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            char = text[before]
            by = np.argsort(char, kind="stable")
            count = np.bincount(char, minlength=256)
            rank = np.arange(len(before)) - np.repeat(np.cumsum(count) - count, count)
            char = char[by]
            array[edge[char] + rank if step > 0 else edge[char] - 1 - rank] = before[by]
            edge += step * count

    fill = starts.copy()
    put(np.array([len(text)]), False, fill, 1)
    for c in np.flatnonzero(sizes):
        at = starts[c]
        while at < fill[c]:
            at, run = fill[c], array[at:fill[c]].copy()
            put(run, False, fill, 1)
        put(seeds[c], False, fill, 1)
    tail = ends.copy()
    for c in np.flatnonzero(sizes)[::-1]:
        at = ends[c]
        while at > tail[c]:
            at, run = tail[c], array[tail[c]:at][::-1].copy()
            put(run, True, tail, -1)
        put(array[starts[c]:fill[c]][::-1].copy(), True, tail, -1)
    return array


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of the bytes ``text``, sorted by their first ``depth`` bytes at least."""
    smaller = smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return induce(text, smaller, leftmost)
    by_char = leftmost[np.argsort(text[leftmost], kind="stable")]
    array = induce(text, smaller, by_char)
    marked = np.full(len(text), -1)
    marked[leftmost] = np.arange(len(leftmost))
    order = marked[array]
    order = order[order >= 0]  # the leftmost-smaller substrings in order
    stop = np.append(leftmost[1:] + 1, len(text) + 1)
    power, inverse = _powers(1 << len(text).bit_length(), _BASE), _powers(1 << len(text).bit_length(), pow(_BASE, -1, 2**64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * power[:len(text)]), np.zeros(1, np.uint64)])
    content = mixed((total[stop] - total[leftmost]) * inverse[leftmost]) + (stop - leftmost).astype(np.uint64)
    name = np.empty(len(leftmost), np.int64)
    name[order] = np.cumsum(np.concatenate([[True], content[order][1:] != content[order][:-1]]))
    width = 1
    while name.max() < len(name):  # sort the string of names: each round by twice as many of them
        reach = np.append(leftmost, np.full(width, len(text) + depth))[width:]
        if (reach - leftmost).min() >= depth:
            break
        key = name * (len(name) + 1) + np.append(name[width:], np.zeros(min(width, len(name)), np.int64))
        order = np.argsort(key, kind="stable")
        key = key[order]
        name[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]))
        width *= 2
    return induce(text, smaller, leftmost[np.argsort(name, kind="stable")])


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray, depth: int) -> np.ndarray:
    """For each position, the bytes it shares with the suffix sorted before it, right up to ``depth``.

    In runs of positions where the suffix before moves along, the prefix ends
    at the run's next difference; only what follows a run is compared anew.
    """
    n = len(text)
    before = np.full(n, n)
    before[array[1:]] = array[:-1]
    ends = np.flatnonzero(np.diff(before, append=-5) != 1) + 1
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eight = np.ndarray((n + 9,), "<u8", padded.tobytes(), 0, (1,))
    beyond = np.zeros(len(ends), np.int64)
    other = before[ends - 1] + 1
    active = np.arange(len(ends))
    while len(active):
        a, b = ends[active] + beyond[active], other[active] + beyond[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differ = eight[a] ^ eight[b]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8).astype(np.int64)
        beyond[active] += same
        active = active[(same == 8) & (beyond[active] < depth)]
    beyond = np.maximum(np.minimum(beyond, n - np.maximum(ends, other)), 0)
    here = np.arange(n)
    run = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    stop = np.where(text != np.append(text, np.uint8(0))[before], here, n)
    stop[before == n] = here[before == n]
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    return np.where(stop < ends[run], stop, ends[run] + beyond[run]) - here


def repeated_starts(parts: list[bytes], source: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each passage, whether the ``length`` bytes from each start are found elsewhere.

    ``source`` tells where each passage's first byte stands in the corpus, so
    that overlapping passages of one text don't count as repeats.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    array = suffix_array(text, length)
    together = permuted_common_prefixes(text, array, length)[array] >= length
    together[0] = False
    owner = np.repeat(np.arange(len(parts)), size)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
    whole = (inside <= size[owner] - length)[array]  # others run into the next passage
    array, group = array[whole], np.cumsum(~together)[whole]
    place, many = (source[owner] + inside)[array], (copies[owner] > 1)[array]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    found = (np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)) | np.logical_or.reduceat(many, first)
    out = np.zeros(len(text), bool)
    out[array] = np.repeat(found, np.diff(np.append(first, len(array))))
    return np.split(out, np.cumsum(size)[:-1])


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last position of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges.reshape(-1, 2) - [0, 1]


def kept_text() -> Column:
    """The remaining bytes of :func:`remove_repeats` as text; a character that a removed string cuts in two is dropped."""
    text = F.col("kept").cast("string")
    return F.when(F.col("n_removed") == 0, text).otherwise(F.regexp_replace(F.make_valid_utf8(text), "\ufffd", ""))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that starts anywhere else too, first copies included.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining bytes).  Strings are judged on
    the input and never cross documents.  Equal strings have equal anchors, so
    passages with one anchor meet in one shard, each content once, and a suffix
    array finds their common strings; many differing passages with one anchor
    are dealt into pairs of tiles.  Null and empty texts stay empty; rows with
    equal identifiers must be copies of each other and count as repeats.
    """
    rows = texts(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=CUT_BYTES):
            owner, start, size, anchor, content = passages(batch.column("text").to_pylist(), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(anchor), pa.array(content)],
                ["doc_id", "start", "size", "anchor", "content"])

    found = stored(rows.mapInArrow(cut, "doc_id long, start int, size int, anchor long, content long"), "passages")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1")
    found = stored(found.join(anchors.drop("n"), "anchor"), "shared-passages")
    kinds = found.groupBy("anchor", "content", "differ").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "size")).alias("at")).select("*", "at.*").drop("at")
    kinds = stored(kinds, "passage-kinds")
    mixed_kinds = kinds.where("differ")
    crowded = mixed_kinds.groupBy("anchor").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    shards = int((mixed_kinds.agg(F.sum("size")).first()[0] or 0) // SHARD + 1)
    own = F.pmod(F.xxhash64("content"), F.col("tiles")).cast("int")
    dealt = mixed_kinds.join(crowded, "anchor", "left").fillna(1, "tiles").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn(
        "shard", F.when(F.col("tiles") == 1, F.struct(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("a"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
        .otherwise(F.struct(F.col("anchor").alias("a"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))))
    wanted = dealt.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "anchor", "content", "copies", "start", "size")).alias("parts"))
    # Both joins with the texts ask for the same rows by the same key, so Spark shuffles the texts once.
    wanted = wanted.where("doc_id is not null").withColumnRenamed("doc_id", "id")
    pieces = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "text", F.explode("parts").alias("p")).select(
        "p.shard", "p.anchor", "p.content", "p.copies", (F.xxhash64("doc_id") + F.col("p.start")).alias("source"),
        F.substring("text", F.col("p.start") + 1, F.col("p.size")).alias("part"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates(["anchor", "content"])
        flags = repeated_starts(pdf["part"].tolist(), pdf["source"].to_numpy(), pdf["copies"].to_numpy(), length)
        runs = [_runs(f) for f in flags]
        n = [len(r) for r in runs]
        spans = np.concatenate(runs)
        return pd.DataFrame({"anchor": np.repeat(pdf["anchor"].to_numpy(), n), "content": np.repeat(pdf["content"].to_numpy(), n),
                             "first": spans[:, 0], "stop": spans[:, 1] + length})

    some = pieces.groupBy("shard").applyInPandas(compare, "anchor long, content long, first int, stop int")
    every = kinds.where("copies > 1 and not differ").select("anchor", "content", F.lit(0).alias("first"), F.col("size").alias("stop"))
    spans = found.join(some.unionAll(every), ["anchor", "content"]).groupBy("doc_id").agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("stop")).alias("stop"))).alias("spans"))
    spans = spans.where("doc_id is not null").withColumnRenamed("doc_id", "id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                kept, at, runs = [], 0, 0
                for first, stop in sorted((s["first"], s["stop"]) for s in spans or ()):
                    if first > at or not runs:
                        kept.append(text[at:first])
                        runs += 1
                    at = max(at, stop)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), runs, kept))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
