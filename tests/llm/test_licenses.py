import random
import re

from ledgerline.llm.licenses import CONTAINED, scan_licenses, standard_templates


def contained(template, text):
    sets = []
    for t in (template, text or ""):
        w = [x.strip(".,;:!?()[]{}<>\"'`*#/-") for x in re.findall(r"[^\x20\x09-\x0D]+", t.lower())]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)})
    return len(sets[0] & sets[1]) / len(sets[0])


def test_notices_equal_brute_force(spark):
    r, templates = random.Random(2), standard_templates()
    noise = lambda n: " ".join(f"word{r.randrange(500)}" for _ in range(n))
    texts = {i: f"{noise(r.randrange(300))}\n{r.choice(templates)[1].upper()}  {noise(r.randrange(50))}" for i in range(200)}
    for i in range(200, 300):  # notices with a changed word
        words = r.choice(templates)[1].split()
        words[r.randrange(len(words))] = "changed"
        texts[i] = noise(20) + " " + " ".join(words)
    texts |= {300: None, 301: "", 302: "the MIT License", 303: noise(50000) + " " + templates[2][1] + noise(50000)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, license string")
    got = {(x.doc_id, x.template) for x in scan_licenses(docs.repartition(3)).collect()}
    assert got == {(i, k) for i, t in texts.items() for k, (_, text) in enumerate(templates) if contained(text, t) >= CONTAINED}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_notice_in_the_documents_is_found(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    noted = {x.doc_id for x in docs.where("text rlike '(?i)(licensed|released) under (the )?(MIT|Apache|GNU|CC)'").collect()}
    assert {x.doc_id for x in scan_licenses(docs).collect()} == noted and noted
