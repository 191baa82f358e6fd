from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_copies, drop_repeats, run


def test_stages_keep_the_columns_and_pack_the_rest(spark, root, small_docs):
    docs, kept = small_docs, []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, f"{root}/sf0.001")
        assert docs.columns == small_docs.columns
        kept.append(docs.count())
    assert small_docs.count() >= kept[0] >= kept[1] > kept[2] >= kept[3] > 0.5 * small_docs.count()
    assert run(spark, f"{root}/sf0.001").select("doc_id").distinct().count() == kept[3]


def test_stages_take_odd_rows(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, f"{root}/odd")
    assert docs.count()


def test_a_repeated_row_leaves_one_document(spark):
    texts = [" ".join(f"{name}{i * i % 997}" for i in range(200)) for name in ("first", "second", "third")]
    docs = spark.createDataFrame([(i, texts[i], "en") for i in (0, 1, 1, 2)], "doc_id long, text string, lang string").withColumn("n_chars", F.char_length("text").cast("long"))
    got = drop_repeats(spark, drop_near_copies(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text) for r in got.collect()) == list(enumerate(texts))


def test_a_shared_passage_of_51_words_goes(spark):
    passage = " ".join(f"p{i * i % 997:04}" for i in range(51))
    own = [[" ".join(f"{name}{i * i % 997}{name}" for i in part) for part in (range(100), range(100, 200))] for name in ("first", "second")]
    docs = spark.createDataFrame([(i, f"{a} {passage} {b}", "en") for i, (a, b) in enumerate(own)], "doc_id long, text string, lang string").withColumn("n_chars", F.char_length("text").cast("long"))
    got = {r.doc_id: r.text for r in drop_repeats(spark, docs, "").collect()}
    assert 250 <= len(passage) < 400 and got == {i: a + b for i, (a, b) in enumerate(own)}
