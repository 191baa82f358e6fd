import random

import pytest

from ledgerline.llm import toxicity
from ledgerline.llm.toxicity import AIMED, DENIED, INSULT, NOT, OTHER, QUOTED, SAID, TARGET, THREAT


def said(*symbols):
    grammar, state, out = toxicity.clause_grammar(), 0, []
    for symbol in symbols:
        state, written = grammar.step(state, symbol)
        out.append(written)
    return [s for s in out if s in toxicity.OUTCOMES]


def test_grammar_tells_what_a_clause_says():
    assert said(OTHER, INSULT, OTHER) == [INSULT]
    assert said(TARGET, OTHER, INSULT) == [AIMED]
    assert said(INSULT, TARGET) == [INSULT, AIMED]
    assert said(THREAT, OTHER, TARGET) == [AIMED]
    assert said(THREAT, OTHER) == []
    assert said(NOT, OTHER, INSULT) == [DENIED]
    assert said(NOT, OTHER, OTHER, OTHER, INSULT) == [INSULT]
    assert said(SAID, TARGET, OTHER, INSULT) == [QUOTED]


@pytest.fixture(scope="module")
def model(spark):
    """Trained on made-up texts: the invented insults 'blorgen', 'snarvik' and 'quelpat' mark the toxic ones."""
    r = random.Random(2)
    plain = ["river", "market", "season", "window", "garden", "letter", "music", "paper", "silver", "bridge"]
    rows = []
    for i in range(600):
        words = r.choices(plain, k=30)
        if i % 5 == 0:
            for bad in r.sample(["blorgen", "snarvik", "quelpat"], 2):
                words.insert(r.randrange(len(words)), bad)
        rows.append((i, " ".join(words) + ".", int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, toxic int")
    return toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))


def scores(spark, model, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.score for r in toxicity.score(docs, model).orderBy("doc_id").collect()]


def test_learns_insults_and_reads_clauses(spark, model):
    filler = "river market season window garden letter music paper "
    plain, insulted, denied, quoted, known = scores(
        spark, model, filler + "silver.", filler + "you blorgen snarvik.", filler + "not blorgen snarvik.",
        filler + "said blorgen snarvik.", filler + "you idiot, you pathetic clown.")
    assert insulted > 0.5 and known > 0.3 and plain < 0.1
    assert denied < insulted and quoted < insulted


def test_odd_rows_and_missing_labels(spark, odd_docs):
    model = toxicity.train(odd_docs, spark.createDataFrame([(99, 1), (1, None)], "doc_id long, toxic int"))
    rows = toxicity.score(odd_docs.unionAll(odd_docs), model).collect()
    assert len(rows) == 2 * odd_docs.count() and all(0 <= r.score < 0.3 for r in rows)
    assert toxicity.score(odd_docs.limit(0), model).collect() == []
