"""The corpus pipeline on made-up documents, one kind for each stage."""

import corpus_pipeline

from lakeforge.session import run_dir

ITEM = "The quick brown fox jumps over the lazy dog near the river bank at dawn."


def test_each_stage_takes_effect(spark):
    folder = run_dir(spark, "pipeline-test")
    plain = [" ".join(f"{w}{i % 7}{w}" if k % 9 == 0 else w for k, w in enumerate(f"some words of document {i} that say nothing new ".split() * 9)) for i in range(6)]
    texts = {0: plain[0], 1: plain[1] + " unlike any other text here", 2: plain[0], 3: "12345 !!", 4: f"{ITEM} {ITEM.lower()}", 5: None,
             6: 'my token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" is made up for this test'}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(k) for k in kept] == [[0, 1, 2, 4, 6], [0, 1, 4, 6], [0, 1, 6], [0, 1, 6]]
    assert "24be" not in kept[-1][6] and kept[-1][0] == texts[0]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 1, 6}
