import hashlib

from pyspark.sql import functions as F

from ledgerline.llm import jobs
from ledgerline.llm.fingerprints import likeness, with_fingerprint, with_next


def test_next_row_in_descending_order(spark):
    ids = [3, 90, 14, 15, 92, 65, 35, 89, 79, 0, -7, 5000]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "k long, t string")
    for parts in (1, 3, 40):
        got = {r.k: r.u for r in with_next(df, "k", {"t": "u"}, parts).collect()}
        down = sorted(ids, reverse=True)
        assert got == {a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])}
    assert with_next(df.where("k = 3"), "k", {"t": "u"}).first().u == "t3"
    assert with_next(df.where("k = 4"), "k", {"t": "u"}).count() == 0


def test_equal_texts_and_changed_texts(spark, odd_docs):
    got = {r.doc_id: tuple(r.f) for r in with_fingerprint(odd_docs, "text", "f").collect()}
    assert got[1] == got[2] == () and got[6] == got[7] and len(set(got.values())) == len(got) - 2
    body = " ".join(f"w{i * i % 997}x{i}" for i in range(400))
    pairs = [(body, body, 1.0, 1.0), (body, body.replace("x7 ", "x8 "), 0.8, 1.0),
             (body, "other " * 30 + "text", 0.0, 0.0), ("", "", 1.0, 1.0), ("a", "", 0.0, 0.0)]
    df = spark.createDataFrame(pairs, "a string, b string, low double, high double")
    df = with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb")
    for r in df.withColumn("near", likeness(F.col("fa"), F.col("fb"))).collect():
        assert r.low <= r.near <= r.high


def test_long_texts_show_small_changes_and_shared_passages(spark):
    words = [f"w{i * i % 9973}x{i}" for i in range(10000)]
    changed = words[:5000] + [f"new{i}" for i in range(20)] + words[5020:]
    other = [f"other{i}" for i in range(3000)] + words[7000:7060] + [f"more{i}" for i in range(3000)]
    rows = [(name, " ".join(x)) for name, x in (("whole", words), ("changed", changed), ("other", other), ("half", words[:5000]))]
    df = with_fingerprint(spark.createDataFrame(rows, "name string, text string"), "text", "f").drop("text")
    pairs = df.where("name = 'whole'").select(F.col("f").alias("w")).crossJoin(df)
    near = {r.name: r.near for r in pairs.select("name", likeness(F.col("w"), F.col("f")).alias("near")).collect()}
    assert near["whole"] == 1 and 0.99 < near["changed"] < 1 and 0 < near["other"] < 0.02
    assert 0.6 < near["half"] < 0.73  # half of the anchors: 2 * 1 / (2 + 1)
    places = {r.name: {x.hash: x.at for x in r.f} for r in df.collect()}
    shared = places["whole"].keys() & places["other"].keys()
    assert len(shared) > 10 and {places["whole"][h] - places["other"][h] for h in shared} == {4000}


def test_half_replaced_documents_stay_near(spark, small_docs, root):
    rows = jobs.fingerprint_documents(spark, f"{root}/sf0.001").collect()
    texts = {r.doc_id: r.text or "" for r in small_docs.collect()}
    down = sorted(texts, reverse=True)
    follower = dict(zip(down, down[1:] + down[:1]))
    for r in rows:
        t, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        assert r.edited_sha256 == hashlib.sha256((t[:len(t) - half] + texts[follower[r.doc_id]][:half]).encode()).hexdigest()
    assert len(rows) == len(texts)
    assert sum(r.near_edited for r in rows) / len(rows) > 0.35 > 0.1 > sum(r.near_next for r in rows) / len(rows)
