import random

from pyspark.sql import functions as F

from rateflow.llm import toxicity

CALM, RUDE = "the garden grows well in warm rain and we read books".split(), "zork blarg fnord".split()  # made-up rude words


def test_learns_from_labels_and_judges_other_documents(spark, documents):
    rng = random.Random(5)
    texts, toxic = [], []
    for k in range(900):
        words = rng.choices(CALM, k=30)
        toxic.append(k % 3 == 0)
        texts.append(" ".join(words[:15] + rng.sample(RUDE, 2) * toxic[-1] + words[15:]))
    docs = documents(texts)
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 600"))
    assert 0 < len(model.features) < 500
    scored = {r.doc_id: r.score for r in toxicity.score(docs, model).where("doc_id >= 600").collect()}
    assert all((p >= 0.3) == toxic[k] for k, p in scored.items())
    kept = toxicity.score(docs, model, keep_below=0.3)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(toxic) if not t}


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (4, 0), (4, 1), (None, 1), (5, None), (99, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score(odd_documents.withColumn("Score", F.lit("x")), toxicity.train(odd_documents, known))
        assert scored.where("score between 0 and 1").count() == odd_documents.count()
