"""Toxicity of texts from a weighted grammar: composed finite-state transducers that read clauses."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, texts

#: Labelled documents that the grammar learns from at most, picked by a hash of their identifier.
SAMPLE = 20_000
#: Words that a worker keeps before it starts afresh.
MOST_WORDS = 300_000
#: Beginnings of words, in letters, that the lexicon weighs besides whole words.
STEMS = range(3, 9)
#: Least weight (a difference of log odds) and least number of toxic documents for a word to count as an insult.
LEAST_WEIGHT, LEAST_DOCUMENTS = 1.5, 3

OTHER, INSULT, THREAT, TARGET, NOT, SAID, AIMED, DENIED, QUOTED = range(9)
#: What a clause can say, and how much each counts before the labels are seen.
OUTCOMES = {INSULT: 1.0, AIMED: 1.5, THREAT: 1.5, DENIED: 0.2, QUOTED: 0.3}

#: English, German, French and Spanish words of each kind.
KNOWN = {
    INSULT: """idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown
        dumm dummkopf trottel abschaum wertlos widerlich débile crétin ordure minable imbécile estúpido basura patético""",
    THREAT: """kill hurt destroy beat smash shoot stab burn hang töten umbringen schlagen vernichten verletzen
        tuer frapper détruire blesser matar golpear destruir quemar""",
    TARGET: """you your yours yourself u ur he she him her they them du dich dir dein deine ihr euch sie
        tu toi ton ta vous votre vos tú ti usted ustedes vosotros""",
    NOT: """not no never isn't aren't wasn't don't doesn't didn't nobody without nicht kein keine nie niemals ohne
        pas jamais aucun sans nunca jamás ningún sin""",
    SAID: """said says say told wrote writes called calls claimed claims quoted sagte sagt schrieb nannte behauptet
        dit disait écrit appelé dijo dice escribió llamó""",
}


@dataclass
class Transducer:
    """Rewrites a sequence of symbols. ``arcs`` maps (state, symbol) to the next state and the symbol written.

    Without an arc a symbol is written as it is, and the state becomes ``rest[state]`` (by default it stays).
    """
    states: int
    arcs: dict[tuple[int, int], tuple[int, int]]
    rest: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (self.rest.get(state, state), symbol))

    def then(self, other: Transducer) -> Transducer:
        """The transducer that does the same as ``other`` reading what this one writes."""
        arcs = {}
        for a in range(self.states):
            for b in range(other.states):
                for symbol in range(QUOTED + 1):
                    next_a, written = self.step(a, symbol)
                    next_b, out = other.step(b, written)
                    arcs[a * other.states + b, symbol] = (next_a * other.states + next_b, out)
        return Transducer(self.states * other.states, arcs)


def clause_grammar(reach: int = 3) -> Transducer:
    """Reported speech, then negation of the next ``reach`` words, then the person whom an insult or threat is aimed at."""
    reported = Transducer(2, {(0, SAID): (1, SAID), (1, INSULT): (1, QUOTED), (1, THREAT): (1, QUOTED)})
    negated = Transducer(reach + 1, {(s, NOT): (reach, NOT) for s in range(reach + 1)} | {
        (s, bad): (s - 1, DENIED) for s in range(1, reach + 1) for bad in (INSULT, THREAT)}, {s: s - 1 for s in range(1, reach + 1)})
    # states: nobody named, somebody named, an insult or a threat waits for its target
    aimed = Transducer(3, {(0, TARGET): (1, TARGET), (0, INSULT): (2, INSULT), (0, THREAT): (2, OTHER),
                           (1, INSULT): (1, AIMED), (1, THREAT): (1, THREAT), (2, TARGET): (1, AIMED), (2, THREAT): (2, OTHER)})
    return reported.then(negated).then(aimed)


LETTERS = regex.compile(r"\p{L}+(?:'\p{L}+)?")
CLAUSE_END = regex.compile(rb"[.!?;:][\"')\]]*$")


class Lexicon(dict):
    """Maps a word (bytes, with its punctuation) to a row: its symbol, its weight and whether a clause ends after it."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.known = {w: kind for kind, words in KNOWN.items() if kind != INSULT for w in words.split()}
        self.weights = weights
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.bare: dict[str, int] = {}
        self.symbol, self.weight, self.ends, self.form = bytearray(), [], bytearray(), []

    def insult(self, word: str) -> float:
        """The weight of the word or else of its longest known beginning; 0 if it is no insult."""
        found = self.weights.get(word + "$")
        for n in reversed(STEMS):
            if found is None and len(word) >= n:
                found = self.weights.get(word[:n])
        return found or 0.0

    def __missing__(self, token: bytes) -> int:
        found = LETTERS.search(token.decode("utf-8", "replace").lower())
        word = found.group() if found else ""
        weight = self.insult(word) if word else 0.0
        self.symbol.append(self.known.get(word, INSULT if weight > 0 else OTHER))
        self.weight.append(weight or 3.0)
        self.ends.append(CLAUSE_END.search(token) is not None)
        self.form.append(self.bare.setdefault(word, len(self.bare)))
        self[token] = row = len(self)
        return row


def clause_scores(docs: list[bytes], lexicon: Lexicon, grammar: Transducer) -> np.ndarray:
    """A row for each text: the summed weights of what its clauses say, by outcome, and the logarithm of its length.

    A word counts once for each outcome, however often a text repeats it.
    """
    if len(lexicon) > MOST_WORDS:
        lexicon.clear()
    words = [d.replace(b"\n", b" . ").split() for d in docs]
    n = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.fromiter(map(lexicon.__getitem__, chain.from_iterable(words)), np.int64, int(n.sum()))
    out = np.zeros((len(docs), len(OUTCOMES) + 1))
    out[:, -1] = np.log1p(n)
    if not len(rows):
        return out
    symbols, ends = np.frombuffer(bytes(lexicon.symbol), np.uint8)[rows], np.frombuffer(bytes(lexicon.ends), np.uint8)[rows]
    ends[np.cumsum(n)[n > 0] - 1] = 1
    stops = np.flatnonzero(ends) + 1
    bad = np.flatnonzero((symbols == INSULT) | (symbols == THREAT))
    owner = np.repeat(np.arange(len(docs)), n)
    seen, place = set(), {outcome: i for i, outcome in enumerate(OUTCOMES)}
    for clause in np.unique(np.searchsorted(stops, bad, side="right")):
        start, stop = stops[clause - 1] if clause else 0, stops[clause]
        doc, state, last = owner[start], 0, 0
        for row, symbol in zip(rows[start:stop].tolist(), symbols[start:stop].tolist()):
            state, said = grammar.step(state, symbol)
            if symbol in (INSULT, THREAT):
                last = row
            if said in place and (doc, said, lexicon.form[last]) not in seen:
                seen.add((doc, said, lexicon.form[last]))
                out[doc, place[said]] += lexicon.weight[last]
    return out


@dataclass
class ToxicityModel:
    """The insults' weights, and how much the clauses count: by ``OUTCOMES``, and what single outcomes add to that."""
    insults: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.array([1.0, *[0.0] * len(OUTCOMES), -2.0]))
    scale: float = 5.0

    def chance(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(scores) @ self.weights, -30, 30)))

    def inputs(self, scores: np.ndarray) -> np.ndarray:
        said = scores[:, :-1] / self.scale
        return np.column_stack([said @ list(OUTCOMES.values()), said[:, 1:], scores[:, -1] / 10, np.ones(len(scores))])

    def fit(self, scores: np.ndarray, toxic: np.ndarray, steps: int = 400, hold: float = 3.0) -> ToxicityModel:
        """Logistic regression by Newton's method; ``hold`` pulls the weights to where they are now."""
        x, first = self.inputs(scores), self.weights.copy()
        pull = np.array([hold] * (x.shape[1] - 1) + [1e-3])
        for _ in range(steps):
            p = self.chance(scores)
            slope = x.T @ (p - toxic) + pull * (self.weights - first)
            move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
            self.weights = self.weights - move * min(1, 2 / (np.abs(move).max() + 1e-9))
            if np.abs(move).max() < 1e-6:
                break
        return self


def _units(text: Column) -> Column:
    """The distinct words of a text, marked with $, and their beginnings."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+(?:'\p{L}+)?"), F.lit(0)))
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.filter(F.array(
        F.concat(w, F.lit("$")), *(F.when(F.char_length(w) >= n, F.left(w, F.lit(n))) for n in STEMS)), lambda x: x.isNotNull()))))


def _first_shingle(words: str) -> Column:
    """A hash that near copies mostly share: the smallest over all sequences of three words in the column ``words``."""
    return F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))


def _insults(counts: DataFrame, half: int | None, total: dict) -> dict[str, float]:
    """Weights of words and beginnings that toxic documents hold far more often; 0 for ordinary ones that begin alike.

    ``half`` leaves out one half of the documents (None: neither).
    """
    names = [f"{kind}{h}" for h in (0, 1) if h != half for kind in ("toxic", "clean")]
    toxic, clean = (sum(F.col(c) for c in names if c.startswith(kind)) for kind in ("toxic", "clean"))
    share = (sum(total[c] for c in names if c.startswith("toxic")) + 1) / (sum(total[c] for c in names) + 10)
    p = (toxic + 4 * share) / (toxic + clean + 4)
    weighed = counts.select("unit", toxic.alias("toxic"), (toxic + clean).alias("n"), (F.log(p / (1 - p)) - float(np.log(share / (1 - share)))).alias("weight"))
    bad = weighed.where((F.col("weight") >= LEAST_WEIGHT) & (F.col("toxic") >= LEAST_DOCUMENTS)).select("unit", "weight")
    plain = weighed.where((F.col("weight") < LEAST_WEIGHT) & (F.col("n") >= LEAST_DOCUMENTS)).select(
        "unit", F.explode(F.transform(F.sequence(F.lit(STEMS.start), F.char_length("unit") - 1), lambda n: F.left("unit", n))).alias("stem"))
    plain = plain.join(bad.select(F.col("unit").alias("stem")), "stem", "left_semi").select("unit").distinct()
    return {w + "$": 3.0 for w in KNOWN[INSULT].split()} | {r.unit: r.weight for r in bad.unionAll(plain.withColumn("weight", F.lit(0.0))).collect()}


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn the insults and the weights of clauses from up to ``sample`` rows of ``labels`` (``doc_id``, ``toxic``).

    The weights are fitted to clauses whose insults were learned from the other
    half of the documents.  Near copies count once.  Rows without a label or a
    document are left out; without any, only the known words count.
    """
    picked = labels.where("toxic is not null").select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(
        ["label_id"]).orderBy(F.xxhash64("label_id"), "label_id").limit(sample)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), F.col("doc_id") == F.col("label_id")).withColumn(
        "words", F.split("text", r"\s+")).withColumn("key", _first_shingle("words")).dropDuplicates(["key", "toxic"]).withColumn("half", F.pmod("key", F.lit(2)).cast("int")).select("doc_id", "text", "toxic", "half").persist()
    cells = [F.count_if((F.col("toxic") == int(kind == "toxic")) & (F.col("half") == h)).alias(f"{kind}{h}") for h in (0, 1) for kind in ("toxic", "clean")]
    total = rows.agg(*cells).first().asDict()
    counts = rows.select("toxic", "half", F.explode(_units(F.col("text"))).alias("unit")).groupBy("unit").agg(*cells).where(
        F.col("toxic0") + F.col("toxic1") + F.col("clean0") + F.col("clean1") >= LEAST_DOCUMENTS).persist()
    halves = [_insults(counts, h, total) for h in (0, 1)]
    model = ToxicityModel(_insults(counts, None, total))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons, grammar = [Lexicon(w) for w in halves], clause_grammar()
        for batch in slices(batches):
            half = batch.column("half").to_numpy()
            for h, lexicon in enumerate(lexicons):
                part = batch.filter(pa.array(half == h))
                x = clause_scores(part.column("text").to_pylist(), lexicon, grammar)
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(list(x), pa.list_(pa.float64()))], ["toxic", "x"])

    found = rows.select(F.encode("text", "UTF-8").alias("text"), "toxic", "half").mapInArrow(describe, "toxic int, x array<double>").collect()
    rows.unpersist(), counts.unpersist()
    return model.fit(np.array([r.x for r in found]), np.array([r.toxic for r in found])) if found else model


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``score`` from 0 to 1 (higher: likelier toxic), from all clauses of its text.

    Null and empty texts have no clauses and get the score that this has; repeated rows are scored each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, grammar = Lexicon(model.insults), clause_grammar()
        for batch in slices(batches):
            chance = model.chance(clause_scores(batch.column("text").to_pylist(), lexicon, grammar))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")
