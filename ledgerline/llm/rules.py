"""Quality rules whose cutoffs are chosen to limit the clean documents they reject."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.words import words

#: Each rule rejects a document whose measure is above the cutoff; cutoffs from the loosest to the strictest.
SHARES = (0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)
RULES: dict[str, tuple[float, ...]] = {
    "symbol_share": SHARES,
    "capital_share": SHARES,
    "exclamation_share": SHARES,
    "repeat_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15),
    "dup_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "word_length": (40.0, 30.0, 20.0, 15.0, 12.0, 10.0),
}
#: Words in a window; windows found twice count as repetition.
WINDOW = 5
#: Parts into which each stratum is dealt when its cutoffs are joined, so that a common one spreads over tasks.
PARTS = 64


def measure(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and each text's counts: words, their characters, symbols, repeated lines and words.

    ``n_repeat_words`` counts the words that stand in a five-word window found
    twice or more in the text, the first one included.  All counts are 0 for
    null and empty texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    w = lambda i: F.get("_words", i)
    step = docs.select(*keep, text.alias("_text"), words(text).alias("_words"), lines.alias("_lines"))
    step = step.withColumn("_windows", F.when(F.size("_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.slice("_words", F.lit(1), F.size("_words") - (WINDOW - 1)),
                    lambda x, i: F.xxhash64(x, *(w(i + k) for k in range(1, WINDOW))))))
    # windows in order of their hashes; only texts that have equal ones need this
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.withColumn("_sorted", F.when(some, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda k: F.get("_sorted", k)["h"]
    step = step.withColumn("_starts", F.sort_array(F.transform(F.filter(
        "_sorted", lambda s, k: F.coalesce(s["h"] == F.when(k > 0, near(k - 1)), F.lit(False))
        | F.coalesce(s["h"] == near(k + 1), F.lit(False))), lambda s: s["i"])))
    covered = F.aggregate(F.transform("_starts", lambda s, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)
    return step.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("_text", F.lit("!")).cast("long").alias("n_exclamations"))


def _measures() -> dict[str, Column]:
    """What the rules compare, from the counts; null where there is nothing to divide by."""
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return {"symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"),
            "exclamation_share": share("n_exclamations", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"), "word_length": share("word_chars", "n_words")}


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact chance of at most ``k`` hits in ``n`` draws with probability ``p`` each, summed in logarithms."""
    odds = math.log(p / (1 - p))
    first = n.cast("double") * math.log1p(-p)

    def add(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((n - j + 1).cast("double") / j) + odds
        top = F.greatest(state["all"], term)
        return F.struct(term.alias("term"), (top + F.log(F.exp(state["all"] - top) + F.exp(term - top))).alias("all"))

    return F.exp(F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
                             F.struct(first.alias("term"), first.alias("all")), add)["all"])


def tightening() -> list[tuple[str, int]]:
    """All cutoffs, as rule and place in its list, in the one order in which they are tried: each list at an even pace."""
    return sorted(((rule, i) for rule, cuts in RULES.items() for i in range(len(cuts))), key=lambda x: (x[1] + 1) / len(RULES[x[0]]))


def choose_cutoffs(measured: DataFrame, clean: DataFrame, stratum: str = "stratum", max_rejected: float = 0.02,
                   confidence: float = 0.95) -> DataFrame:
    """For each stratum, a column per rule with the strictest cutoff that is proven safe (null: none is).

    ``clean`` lists the ``doc_id`` of documents labelled as good.  Cutoffs are
    added one by one in the order of :func:`tightening`, as long as the exact
    binomial bound shows that all rules so far together reject less than
    ``max_rejected`` of the good documents.  The order is fixed beforehand and
    the first failure ends it, so the steps need no correction; the error chance
    ``1 - confidence`` is divided among the strata that have enough labels to
    prove anything (149 with the standard values).  So with that confidence the
    rules reject at most ``max_rejected`` of the good documents in every
    stratum.  A stratum needs 149 good labels if it is the only one, 217 if it
    is one of four and 366 if it is one of 80; with fewer it gets no cutoffs.
    """
    order = tightening()
    values = _measures()
    held = measured.join(clean.select("doc_id").distinct(), "doc_id", "left_semi").select(stratum, F.least(
        F.lit(len(order)), *(F.when(values[rule] > RULES[rule][i], step) for step, (rule, i) in enumerate(order))).alias("_step"))
    counts = stored(held.groupBy(stratum).agg(F.count("*").alias("n"), F.array(
        *(F.count_if(F.col("_step") <= step) for step in range(len(order)))).alias("over")), "rejected-labels")
    provable = counts.where(F.col("n") * math.log1p(-max_rejected) <= math.log(1 - confidence)).count()
    level = (1 - confidence) / max(provable, 1)

    def is_safe(k: Column) -> Column:
        most = F.col("n") * max_rejected
        return (k < most) & (binomial_tail(F.least(k, F.ceil(most)), F.col("n"), max_rejected) <= level)

    fails = F.array_position(F.transform("over", is_safe), False)  # counted from 1; 0: none fails
    steps = counts.select(stratum, F.when(fails == 0, len(order)).otherwise(fails - 1).alias("_steps"))

    def strictest(rule: str, cuts: tuple[float, ...]) -> Column:
        passed = sum((F.col("_steps") > order.index((rule, i))).cast("int") for i in range(len(cuts)))
        return F.get(F.array(*map(F.lit, cuts)), passed - 1).alias(f"max_{rule}")

    return steps.select(stratum, *(strictest(rule, cuts) for rule, cuts in RULES.items()))


def judge(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", max_rejected: float = 0.02) -> DataFrame:
    """Each document's counts, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 10 words and for those with
    over a fifth of their words in repeated windows.  ``kept`` is false for
    these, and for documents above a cutoff of :func:`choose_cutoffs` for their
    stratum; the cutoffs come from ``labels`` (``doc_id``, ``quality`` 1 for
    good) and limit what is rejected beyond the texts named first.  Null strata form one stratum.  Null and empty texts fail; repeated
    rows are judged each; strata with few labels have no cutoffs.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
                      F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    measured = stored(measure(own, keep=("doc_id", "stratum")), "text-measures")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cutoffs = choose_cutoffs(measured.where(~base), labels.where(F.col("quality") == 1), max_rejected=max_rejected)
    rejected = F.lit(False)
    for rule, value in _measures().items():
        rejected |= F.coalesce(value > F.col(f"max_{rule}"), F.lit(False))
    dealt = measured.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    copies = cutoffs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, ["stratum", "part"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & ~rejected).alias("kept"))
