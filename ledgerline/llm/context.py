"""Language-model scores from context-tree weighting over the bytes of texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import BATCH_BYTES, slices, stored, texts

#: Bytes of context, across words; with the byte itself they fill a 64-bit number.
DEPTH = 7
#: Nearest context bytes by which the tree is dealt into parts; the tree above them is small.
TOP = 2
#: Bytes of text that are counted and scored together, and bytes of text for each part of the tree.
BLOCK_BYTES, PART_BYTES = 24 << 20, 4 << 20
LOG2 = np.log(2)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers (Stirling's series after eight steps up)."""
    y = x + 8
    steps = sum(np.log(x + i) for i in range(8))
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - steps


def log_estimate_any(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


ESTIMATES = log_estimate_any(*np.divmod(np.arange(65536), 256))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log chance of a bit sequence under the Krichevsky-Trofimov estimator, from its whole numbers of bits."""
    large = np.flatnonzero((zeros | ones) > 255)
    out = ESTIMATES[(zeros << 8 | ones) & 65535]
    out[large] = log_estimate_any(zeros[large], ones[large])
    return out


def text_grams(tokens: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text packed with its context, and the texts' numbers of bytes.

    A text is its tokens with a space after each.  The nearest context byte comes
    first and the byte itself last; spaces stand for what lies before the text.
    """
    joined = [b" " * DEPTH + b" ".join(words) + b" " for words in tokens]
    size = np.fromiter(map(len, joined), np.int64, len(joined))
    text = b"".join(joined)
    eight = np.ndarray((len(text) - DEPTH,), "<u8", text, 0, (1,))  # each byte after those before it
    inside = np.ones(len(eight), bool)
    inside[(np.cumsum(size)[:-1, None] - np.arange(1, DEPTH + 1)).ravel()] = False
    eight = eight[inside]
    return eight << np.uint64(8) | eight >> np.uint64(8 * DEPTH), size - DEPTH


def split_words(batch: pa.RecordBatch) -> list[list[bytes]]:
    """The lower-cased words of each text, and its end."""
    return [[*text.lower().split(), b""] for text in batch.column("text").to_pylist()]


def count_texts(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words and grams of some texts, each in order and with their counts in training."""
    seen, learned = set(), Counter()
    room = sum(batch.column("text").nbytes + 2 * len(batch) for batch in batches)
    gram, front, back = np.empty(room, np.uint64), 0, room  # grams of training from the front, others from the back
    for batch in batches:
        tokens, train = split_words(batch), np.array(batch.column("train").to_pylist(), bool)
        for words, learn in zip(tokens, train):
            (learned if learn else seen).update(words)
        own, length = text_grams(tokens)
        trained = np.repeat(train, length)
        used = int(np.count_nonzero(trained))
        gram[front:front + used], gram[back - len(own) + used:back] = own[trained], own[~trained]
        front, back = front + used, back - len(own) + used
    words = np.array(sorted(seen.union(learned)), object)
    known, count = distinct(gram[:front])
    others = distinct(gram[back:])[0]
    at = np.searchsorted(known, others)
    new = np.append(known, np.uint64(0))[at] != others
    new[at == len(known)] = True
    return words, np.array([learned[w] for w in words], np.int64), np.insert(known, at[new], others[new]), np.insert(count, at[new], 0)


def distinct(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort grams in place; the distinct ones and how often each appears."""
    gram.sort()
    first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])[:len(gram)])
    return gram[first], np.diff(first, append=len(gram)).astype(np.uint32)


def add_counts(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of several sorted arrays, in order, with their counts summed up."""
    gram, count = np.concatenate(grams), np.concatenate(counts).astype(np.int64)
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    return gram[first], np.add.reduceat(count[order], first)


def deal(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts items by the part they belong to, where each part starts, and its number."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return order, first, part[first]


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the tree that each gram belongs to, by its nearest context bytes."""
    return ((grams >> np.uint64(8 * (DEPTH + 1 - TOP))).astype(np.int64) * 40503 & 65535) % parts


class Places:
    """Finds grams in an array of distinct ones: hash tables, each with the grams that lost their slot in the one before."""

    def __init__(self, known: np.ndarray):
        self.known, self.tables, rest = known, [], np.arange(len(known), dtype=np.int32)
        while len(rest):
            bits = max(len(rest).bit_length(), 4)
            table = np.zeros(1 << bits, np.int32)
            self.tables.append((table, np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * len(self.tables) & (1 << 64) - 1), np.uint64(64 - bits)))
            slot = self.slots(known[rest])
            table[slot] = rest
            rest = rest[table[slot] != rest]

    def slots(self, gram: np.ndarray, level: int = -1) -> np.ndarray:
        _, factor, shift = self.tables[level]
        return ((gram ^ gram >> np.uint64(32)) * factor >> shift).view(np.int64)

    def find(self, gram: np.ndarray) -> np.ndarray:
        """The place of each gram; all must be known."""
        out = self.tables[0][0][self.slots(gram, 0)]
        lost = np.flatnonzero(self.known[out] != gram)
        for level in range(1, len(self.tables)):
            rest = gram[lost]
            out[lost] = at = self.tables[level][0][self.slots(rest, level)]
            lost = lost[self.known[at] != rest]
        return out


def pack_sorted(grams: np.ndarray) -> bytes:
    """Compress distinct grams in order: of each only the bytes from the first that differs from the gram before."""
    planes = grams.astype(">u8").view(np.uint8).reshape(-1, 8).T
    new = np.ones(planes.shape, bool)
    np.logical_or.accumulate(planes[:, 1:] != planes[:, :-1], axis=0, out=new[:, 1:])
    return zstandard.compress(len(grams).to_bytes(8, "little") + new.sum(axis=0, dtype=np.uint8).tobytes() + planes[new].tobytes(), 1)


def unpack_sorted(packed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    n = int(data[:8].view("<u8")[0])
    width, at = data[8:8 + n], 8 + n
    out = np.empty((n, 8), np.uint8)
    for i in range(8):
        row = np.cumsum(width >= 8 - i)
        out[:, i] = data[at:][row - 1]
        at += int(row[-1])
    return out.view(">u8").ravel().astype(np.uint64)


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers, all first bytes before all second bytes and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(b" ")


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Level:
    """One depth of a part of the tree: distinct (context, byte) pairs in order, with their counts."""

    def __init__(self, pairs: np.ndarray, count: np.ndarray):
        self.pairs, self.count = pairs, count

    def shorten(self, depth: int) -> Level:
        """The pairs with ``depth`` context bytes; ``up`` says which of them each longer pair belongs to."""
        dropped = ((1 << 8 * (DEPTH - depth)) - 1) << 8
        pairs, self.up = np.unique(self.pairs & np.uint64(~dropped & (1 << 64) - 1), return_inverse=True)
        return Level(pairs, np.bincount(self.up, self.count, len(pairs)).astype(np.int64))

    def weigh(self, k: int, below: Level | None) -> None:
        """Weigh bit ``k`` of the bytes: a binary source for each context and each prefix of ``k`` bits."""
        node = self.pairs >> np.uint64(8 - k)
        new = np.r_[True, node[1:] != node[:-1]]
        self.first, self.node = np.flatnonzero(new), np.cumsum(new) - 1
        bit = (self.pairs >> np.uint64(7 - k) & np.uint64(1)).astype(bool)
        self.ones, self.total = np.add.reduceat(self.count * bit, self.first), np.add.reduceat(self.count, self.first)
        self.weighted = log_estimate(self.total - self.ones, self.ones)
        self.share = np.ones(len(self.first))
        if below:
            split = np.bincount(self.node[below.up[below.first]], below.weighted, len(self.first))
            self.share, self.weighted = mix(self.weighted, split)

    def predict(self, k: int) -> None:
        """The chance of each pair's bit ``k`` in its own context, and whether training has that context."""
        ones, total = self.ones[self.node], self.total[self.node]
        self.known, self.own = total > 0, chance((self.pairs >> np.uint64(7 - k) & np.uint64(1)).astype(bool), ones, total)


def mix(estimate: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of a context's own estimate against that of its longer contexts, and the log of the weighted chance."""
    ratio = np.exp(-np.abs(estimate - split))  # of the smaller to the larger
    return np.where(estimate > split, 1, ratio) / (1 + ratio), np.maximum(estimate, split) + np.log1p(ratio) - LOG2


def chance(bit: np.ndarray, ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The chance of each bit after ``ones`` ones among ``total`` bits."""
    return (np.where(bit, ones, total - ones) + 0.5) / (total + 1)


def grow(grams: np.ndarray, count: np.ndarray) -> list[Level]:
    """The levels of a part of the tree, from the longest contexts to those of ``TOP`` bytes."""
    levels = [Level(grams, count)]
    for depth in range(DEPTH - 1, TOP - 1, -1):
        levels.append(levels[-1].shorten(depth))
    return levels


def weigh_bit(levels: list[Level], k: int) -> None:
    for below, level in zip([None, *levels], levels):
        level.weigh(k, below)


def sum_top(levels: list[Level]) -> np.ndarray:
    """For each nearest byte and bit prefix: the summed log chances of the contexts of ``TOP`` bytes, zeros and ones."""
    sums = np.zeros((3, 65536))
    for k in range(8):
        weigh_bit(levels, k)
        top = levels[-1]
        pair = top.pairs[top.first]
        at = (pair >> np.uint64(56)).astype(np.int64) << 8 | 1 << k | (pair & np.uint64(255)).astype(np.int64) >> 8 - k
        for row, value in zip(sums, (top.weighted, top.total - top.ones, top.ones)):
            row += np.bincount(at, value, 65536)
    return sums


def score_grams(levels: list[Level], upper: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The log10 chance of each gram's byte, mixed over all depths.

    ``upper`` has share, ones and total of the empty context and of each nearest
    byte.  Where training lacks the next longer context, the present one decides.
    """
    score = np.zeros(len(levels[0].pairs))
    top = levels[-1]
    byte, nearest = (top.pairs & np.uint64(255)).astype(np.int64), (top.pairs >> np.uint64(56)).astype(np.int64)
    for k in range(8):
        weigh_bit(levels, k)
        for level in levels:
            level.predict(k)
        prefix, bit = 1 << k | byte >> 8 - k, (byte >> 7 - k & 1).astype(bool)
        at = [prefix, nearest << 8 | prefix]
        steps = [(share[i], chance(bit, ones[i], total[i])) for i, (share, ones, total) in zip(at, upper)]
        mixed, rest = np.zeros(len(byte)), np.ones(len(byte))
        for (share, own), known in zip(steps, (upper[1][2][at[1]] > 0, top.known)):
            mixed, rest = mixed + rest * own * np.where(known, share, 1), rest * np.where(known, 1 - share, 0)
        for level, below in zip(levels[:0:-1], levels[-2::-1]):
            share = level.share[level.node][below.up]
            mixed, rest, own = mixed[below.up], rest[below.up], level.own[below.up]
            mixed, rest = mixed + rest * own * np.where(below.known, share, 1), rest * np.where(below.known, 1 - share, 0)
        score += np.log10(mixed + rest * levels[0].own)
    return score


def score_blocks(used: DataFrame) -> DataFrame:
    """The scores of the grams of each block: ``block``, ``part`` and ``scores`` (packed 32-bit floats in the grams' order).

    ``used`` has the sorted ``grams`` of each ``block`` and ``part``, packed, with their ``counts`` in training.  Each part of the tree is weighed by one task; what
    they hand up to the two top levels is at most 65,536 rows.
    """
    def arrays(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
        return ([unpack_sorted(x) for x in table.column("grams").to_pylist()],
                [unpack(x, np.uint32) for x in table.column("counts").to_pylist()])

    def hand_up(table: pa.Table) -> pa.Table:
        sums = sum_top(grow(*add_counts(*arrays(table))))
        at = np.flatnonzero(sums[1] + sums[2])
        return pa.table({"at": at, "split": sums[0][at], "zeros": sums[1][at].astype(np.int64), "ones": sums[2][at].astype(np.int64)})

    handed = used.groupBy("part").applyInArrow(hand_up, "at long, split double, zeros long, ones long")
    rows = handed.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("split", "zeros", "ones")]).toArrow()
    split, zeros, ones = np.zeros(65536), np.zeros(65536, np.int64), np.zeros(65536, np.int64)
    for array, name in ((split, "split"), (zeros, "zeros"), (ones, "ones")):
        array[rows.column("at").to_numpy()] = rows.column(name).to_numpy()
    share, weighted = mix(log_estimate(zeros, ones), split)
    all_zeros, all_ones = (x.reshape(256, 256).sum(axis=0) for x in (zeros, ones))
    root, _ = mix(log_estimate(all_zeros, all_ones), weighted.reshape(256, 256).sum(axis=0))
    upper = [(root, all_ones, all_zeros + all_ones), (share, ones, zeros + ones)]

    def score_part(table: pa.Table) -> pa.Table:
        grams, counts = arrays(table)
        known, count = add_counts(grams, counts)
        value = score_grams(grow(known, count), upper).astype(np.float32)
        return pa.table({"block": table.column("block"), "part": table.column("part"),
                         "scores": pa.array([pack(value[np.searchsorted(known, g)]) for g in grams], pa.binary())})

    return used.groupBy("part").applyInArrow(score_part, "block long, part long, scores binary")


def sum_words(used: DataFrame) -> DataFrame:
    """The training ``counts`` of each block's words in all blocks, with each part's ``tokens`` and ``distinct`` words in training."""
    def sum_part(table: pa.Table) -> pa.Table:
        row: dict[bytes, int] = {}
        at = [np.array([row.setdefault(w, len(row)) for w in unpack_words(x)]) for x in table.column("words").to_pylist()]
        n = np.zeros(len(row), np.int64)
        for rows, counts in zip(at, table.column("counts").to_pylist()):
            n[rows] += unpack(counts, np.int64)
        once = np.arange(len(at)) == 0
        return pa.table({"block": table.column("block"), "part": table.column("part"), "counts": pa.array([pack(n[rows]) for rows in at], pa.binary()),
                         "tokens": once * n.sum(), "distinct": once * np.count_nonzero(n)})

    return used.groupBy("part").applyInArrow(sum_part, "block long, part long, counts binary, tokens long, distinct long")


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a byte model of the documents for which ``training`` (over ``doc_id``) holds.

    One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score``
    (log10 chance of the text under context-tree weighting; divided by the
    number of bytes it gives the code length per byte).  Letters A-Z count as
    lower case; a text is its words, a space after each, and an end.  Texts are
    packed into blocks where they are read, and each block fetches only what its
    own words and byte strings need.  Null and empty texts are just an end; repeated rows are
    scored each, and train as often as they appear.
    """
    rows = texts(docs, id_col, text_col).withColumn("train", F.coalesce(training, F.lit(True)))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, block_bytes = int(min(size // PART_BYTES + 1, 65536)), BLOCK_BYTES

    def dealt(words: np.ndarray, grams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        return [deal(np.fromiter(map(crc32, words), np.int64, len(words)) % parts), deal(part_of(grams, parts))]

    def count_block(block: int, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: np.ndarray, **columns: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": np.full(len(part), block), "part": part, **{
                c: pa.array(columns.get(c, [None] * len(part)), pa.binary()) for c in ("docs", "words", "grams", "counts")}})

        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as stream:
            for batch in batches:
                stream.write_batch(batch)
        yield rows(np.zeros(1, np.int64), docs=[packed.getvalue().to_pybytes()])
        words, n, grams, count = count_texts(batches)
        (by_word, first_word, word_part), (by_gram, first_gram, gram_part) = dealt(words, grams)
        yield rows(word_part, words=[zstandard.compress(b" ".join(x), 3) for x in np.split(words[by_word], first_word[1:])],
                   counts=[pack(x) for x in np.split(n[by_word], first_word[1:])])
        yield rows(gram_part, grams=[pack_sorted(x) for x in np.split(grams[by_gram], first_gram[1:])],
                   counts=[pack(x) for x in np.split(count[by_gram], first_gram[1:])])

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches, size=min(BATCH_BYTES, block_bytes)):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= block_bytes:
                yield from count_block(block, held)
                block, held, size = block + 1, [], 0
        if held:
            yield from count_block(block, held)

    used = stored(rows.mapInArrow(
        count_blocks, "block long, part long, docs binary, words binary, grams binary, counts binary"), "block-counts")
    words = stored(sum_words(used.where("words is not null").select("block", "part", "words", "counts")), "words")
    total, distinct_words = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    scored = score_blocks(used.where("grams is not null").select("block", "part", "grams", "counts"))

    def add_up(docs: pa.Table, needed: pa.Table) -> pa.Table:
        batches = list(pa.ipc.open_stream(docs.column("docs")[0].as_buffer()))
        words, _, grams, _ = count_texts(batches)
        needed = needed.sort_by("part")
        n, value = np.empty(len(words), np.int64), np.empty(len(grams), np.float32)
        for (order, _, _), out, name in zip(dealt(words, grams), (n, value), ("counts", "scores")):
            out[order] = np.concatenate([unpack(x, out.dtype) for x in needed.column(name).drop_null().to_pylist()])
        row, places = dict(zip(words, range(len(words)))), Places(grams)
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct_words + 1)))
        out = []
        for batch in batches:
            tokens = split_words(batch)
            size = np.fromiter(map(len, tokens), np.int64, len(tokens))
            at = np.fromiter(map(row.__getitem__, chain.from_iterable(tokens)), np.int64, int(size.sum()))
            sums = [np.add.reduceat(x[at], np.cumsum(size) - size) for x in ((n > 0).astype(np.int64), base)]
            gram, length = text_grams(tokens)
            out.append(pa.table({"doc_id": batch.column("doc_id"), "held_out": pa.array(~np.array(batch.column("train").to_pylist(), bool)), "n_tokens": size,
                                 "n_known": sums[0], "train_tokens": np.full(len(size), total, np.int64), "base_score": sums[1],
                                 "score": np.add.reduceat(value[places.find(gram)].astype(float), np.cumsum(length) - length)}))
        return pa.concat_tables(out)

    needed = words.select("block", "part", "counts").unionByName(scored, allowMissingColumns=True)
    return used.where("docs is not null").select("block", "docs").groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
