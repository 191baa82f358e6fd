"""Groups of spelling variants: words that differ by one letter, found in a trie of letter counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Letters counted together; level i of the trie branches by how many letters of group i a word has.
#: All other letters share one more group, the last level.
GROUPS = ("e", "n", "t", "i", "a", "r", "s", "h", "o", "d", "l", "cu", "gm", "bp", "fv", "kwy")
#: Words below one node of the trie that one task may hold; fuller nodes are split by further levels.
NODE_WORDS = 20_000
#: Words that the search compares directly instead of branching further.
LEAF_WORDS = 32
#: Pairs that are compared at a time.
PAIRS = 1 << 17
#: Longer words are compared one by one.
LONG = 40
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters, of which only A-Z are lower-cased."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))


def letter_counts(word: Column, levels: int) -> Column:
    """How many letters of each of the first ``levels`` groups the word has."""
    counts = [F.char_length(word) - F.char_length(F.translate(word, g, "")) for g in GROUPS[:levels]]
    rest = F.char_length(F.translate(word, "".join(GROUPS), ""))
    return F.array(*[*counts, rest][:levels])


def _levels(words: DataFrame, most: int) -> int:
    """How many levels of the trie must be fixed so that at most ``most`` words stand below any node."""
    all_levels = len(GROUPS) + 1
    counted = words.select(letter_counts(F.col("word"), all_levels).alias("c")).groupBy("c").count()
    counted = stored(counted, "letter-counts")
    for level in range(1, all_levels):
        if (counted.groupBy(F.slice("c", 1, level)).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0) <= most:
            return level
    return all_levels


def _reached(levels: int) -> Column:
    """The nodes at which the search for a word with the counts ``_own`` goes on: the same counts, one less in a
    group, and one more in a later group besides."""
    moved = lambda less, more=None: F.transform("_own", lambda x, i: x - (i == less).cast("int") + (
        F.lit(0) if more is None else (i == more).cast("int")))
    less = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda i: moved(i))
    both = [F.transform(F.sequence(F.lit(i + 1), F.lit(levels - 1)), lambda j, i=i: moved(F.lit(i), j)) for i in range(levels - 1)]
    return F.filter(F.concat(F.array("_own"), less, *both), lambda c: F.array_min(c) >= 0)


def count_vectors(words: list[str]) -> np.ndarray:
    """A row of letter counts for each word, in the order of the trie's levels."""
    groups = {ord(c): chr(i) for i, g in enumerate(GROUPS) for c in g}
    last = len(GROUPS)
    out = np.zeros((len(words), last + 1), np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    level = np.full(max(256, int(letters.max(initial=0)) + 1), last)
    for code, group in groups.items():
        level[code] = ord(group)
    np.add.at(out, (np.repeat(np.arange(len(words)), lengths), level[letters]), 1)
    return out


class CountTrie:
    """Words by their letter counts, one group of letters after the other."""

    def __init__(self, vectors: np.ndarray, level: int = 0):
        self.root = self._node(vectors, np.arange(len(vectors)), level)

    def _node(self, vectors: np.ndarray, rows: np.ndarray, level: int):
        if len(rows) <= LEAF_WORDS or level == vectors.shape[1]:
            return rows
        counts = vectors[rows, level]
        order = np.argsort(counts, kind="stable")
        kinds, first = np.unique(counts[order], return_index=True)
        if len(kinds) == 1:
            return (level, {int(kinds[0]): self._node(vectors, rows, level + 1)})
        return (level, {int(c): self._node(vectors, part, level + 1) for c, part in zip(kinds, np.split(rows[order], first[1:]))})

    def search(self, counts: list[int], less: int, more: int) -> list[np.ndarray]:
        """The leaves within reach, depth first, when up to ``less`` letters may be missing and then ``more`` be new.

        A surplus is allowed only in a later group than the deficit; the search for the
        other word finds the opposite case.
        """
        found, open_nodes = [], [(self.root, less, more)]
        while open_nodes:
            node, less, more = open_nodes.pop()
            if not isinstance(node, tuple):
                found.append(node)
                continue
            level, children = node
            own = counts[level]
            if own in children:
                open_nodes.append((children[own], less, more))
            if less and own - 1 in children:
                open_nodes.append((children[own - 1], 0, more))
            if more and not less and own + 1 in children:
                open_nodes.append((children[own + 1], 0, 0))
        return found


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1:] == b[at + (len(a) == len(b)):]


def half_hashes(words: list[str]) -> np.ndarray:
    """Hashes of each word's first and last half, as the longer and as the shorter or equal word of a pair.

    One edit leaves the first or the last half of the shorter word as it is, so pairs
    without equal hashes need no comparison.  Row 2i is for a word as long as the pair's
    shorter one, row 2i + 1 for one that is longer by a letter.
    """
    half = lambda w, n: (w[:n // 2], w[len(w) - (n - n // 2):])
    return np.array([[hash(part) for part in half(w, len(w) - longer)] for w in words for longer in (0, 1)], np.int64)


def one_edit_pairs(words: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """:func:`one_edit` for many pairs of places in ``words``."""
    n = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.array([w if len(w) <= LONG else "" for w in words], f"<U{LONG + 1}").view(np.uint32).reshape(len(words), -1)
    out = np.zeros(len(left), bool)
    for at in range(0, len(left), PAIRS):
        a, b = left[at:at + PAIRS], right[at:at + PAIRS]
        a, b = np.where(n[a] >= n[b], a, b), np.where(n[a] >= n[b], b, a)
        unlike = codes[a] != codes[b]
        same = unlike.sum(axis=1) == 1
        before = np.cumsum(unlike, axis=1)[:, :-1] == 0
        shorter = (before | (codes[a, 1:] == codes[b, :-1])).all(axis=1)
        out[at:at + PAIRS] = np.where(n[a] == n[b], same, (n[a] == n[b] + 1) & shorter)
    for i in np.flatnonzero(np.maximum(n[left], n[right]) > LONG):
        out[i] = one_edit(words[left[i]], words[right[i]])
    return out


def near_words(words: DataFrame, node_words: int = NODE_WORDS) -> DataFrame:
    """All pairs of ``words`` (``word``, distinct, and ``n``) that differ by one letter, each pair once.

    The words are dealt by the upper levels of the trie, as many as keep every
    part small; each word is looked up in all parts that its search reaches.
    Columns: ``a``, ``n_a``, ``b``, ``n_b``.
    """
    levels = _levels(words, node_words)
    probes = words.withColumn("_own", letter_counts(F.col("word"), levels)).withColumn("_node", F.explode(_reached(levels)))
    away = F.zip_with("_own", "_node", lambda x, y: F.abs(x - y))
    probes = probes.select(F.array_join("_node", ",").alias("node"), "word", "n", F.aggregate(away, F.lit(0), lambda s, x: s + x).alias("spent"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        names, n, spent = table["word"].to_pylist(), table["n"].to_numpy(), table["spent"].to_numpy()
        vectors, halves, size = count_vectors(names), half_hashes(names), np.array(list(map(len, names)))
        here = np.flatnonzero(spent == 0)
        if not len(here):
            return
        trie = CountTrie(vectors[here], levels)
        kinds, kind = np.unique(np.column_stack([vectors, spent]), axis=0, return_inverse=True)
        order = np.argsort(kind.ravel(), kind="stable")
        alike = np.split(order, np.cumsum(np.bincount(kind.ravel()))[:-1])
        left, right, waiting = [], [], 0

        def flush() -> pa.RecordBatch:
            a, b = np.concatenate(left), np.concatenate(right)
            longer = size[a] - size[b]  # the search never loses more letters than it gains
            alike = (halves[2 * a + longer.clip(0, 1)] == halves[2 * b]).any(axis=1) & (longer >= 0) & (longer <= 1)
            a, b = a[alike], b[alike]
            more = vectors[a] - vectors[b]  # of a pair's two searches, the one with the deficit first counts
            more = more[np.arange(len(a)), (more != 0).argmax(axis=1)]
            once = (more > 0) | (more == 0) & (a < b)
            a, b = a[once], b[once]
            near = one_edit_pairs(names, a, b)
            a, b = a[near], b[near]
            return pa.RecordBatch.from_arrays([table["word"].combine_chunks().take(pa.array(a)), pa.array(n[a]),
                                               table["word"].combine_chunks().take(pa.array(b)), pa.array(n[b])], ["a", "n_a", "b", "n_b"])

        for searched, (*counts, used) in zip(alike, kinds.tolist()):
            leaves = trie.search(counts, int(used == 0), int(used < 2))
            if leaves:
                found = here[np.concatenate(leaves)]
                for at in range(0, len(searched), max(1, PAIRS // len(found))):
                    part = searched[at:at + max(1, PAIRS // len(found))]
                    left.append(np.repeat(part, len(found)))
                    right.append(np.tile(found, len(part)))
                    waiting += len(left[-1])
                    if waiting >= PAIRS:
                        yield flush()
                        left, right, waiting = [], [], 0
        if left:
            yield flush()

    return probes.groupBy("node").applyInArrow(run, "a string, n_a long, b string, n_b long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the last form that the forms lead to, ``root``.

    Each round doubles the steps taken and is written to the shared folder.
    A form is at least twice as frequent as its word, so there are no circles and few rounds.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", drop_one_in: int | None = None) -> DataFrame:
    """``word`` and ``n`` of all letter runs of the texts.

    ``drop_one_in`` makes misspellings: a letter is left out of each run whose
    hash with the document's identifier is divisible by this number.
    """
    runs = docs.select(F.col(id_col).cast("string").alias("id"), F.explode(letter_runs(F.col(text_col))).alias("run"))
    word = F.col("run")
    if drop_one_in:
        size, code = F.char_length("run"), F.crc32(F.concat_ws(":", "id", "run"))
        at = (code % size).cast("int")
        word = F.when(code % drop_one_in == 0, F.concat(F.left("run", at), F.substring("run", at + 2, size))).otherwise(word)
    return runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def group_variants(counted: DataFrame, least_length: int = 5, least_n: int = 3) -> DataFrame:
    """Each word with its more common spelling, if any, from words and how often they occur.

    Two words are near if they differ by one inserted, deleted or replaced
    letter.  A word's ``form`` is its most frequent near word (of equally
    frequent ones the first in code-point order) if that is at least twice as
    frequent; ``root`` is where its form, the form's form and so on lead, the
    word itself if nowhere.

    ``counted`` has one row for each ``word``, with ``n``; words shorter than
    ``least_length`` or rarer than ``least_n`` are left out.  Columns:
    ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.
    """
    words = stored(counted.where((F.char_length("word") >= least_length) & (F.col("n") >= least_n)).select("word", "n"), "words")
    near = stored(near_words(words), "near-words")
    both = near.unionAll(near.select("b", "n_b", "a", "n_a"))
    best = stored(both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.max("n_a").alias("own"), F.min(F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("form"))).alias("best")).select(
        "word", "n_near", F.when(-F.col("best.less") >= 2 * F.col("own"), F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("n"))).alias("best")),
        "best-near-words")
    roots = _last_forms(best.where("best is not null").select("word", "best.form"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.n").alias("form_n"))
