import pytest

import corpus_pipeline
from rateflow.session import write_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_the_run_ends_in_a_mix(spark, data_root, tables):
    docs = first = spark.read.parquet(f"{data_root}/{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, f"{data_root}/{tables}")
        assert out.columns == first.columns + ["copy"] * (name == "mixing")
        if name != "mixing":
            assert 0.5 * docs.count() < out.count() <= docs.count(), name
            docs = write_table(out, spark, name)


def test_planted_documents(spark, scratch, documents):
    """Made-up tables: copies, a benchmark passage, an address and made-up rude words."""
    passage = "The quick examination asks which of the seven rivers of the northern plain reaches the sea before winter."
    calm = [f"Report {k}: " + " ".join(f"topic{k * 7 % 89} item{(k * j) % 97} note{j}" for j in range(1, 60)) for k in range(300)]
    rude = [t.replace("note30", "zork blarg") for t in calm[:100]]
    docs = documents([*calm, *rude, calm[5], calm[6].upper(), f"{calm[7]} {passage} {calm[8]}", f"{' '.join(reversed(calm[9].split()))} me@example.org"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(300 <= k < 400)) for k in range(404)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = write_table(stage(spark, docs, scratch), spark, "stage")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(300), 403}
    assert kept[403].endswith(" [EMAIL]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} <= set(kept)
