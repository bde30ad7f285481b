"""What the whole pipeline keeps of a small made-up corpus, insults included."""

import random

import corpus_pipeline
from tests.llm.helpers import DOCS, sentence


def test_pipeline_drops_bad_copied_and_leaked_documents_only(spark, tmp_path):
    rng = random.Random(31)
    items = [sentence(rng, 25) for _ in range(5)]
    good = [sentence(rng, 80) for _ in range(300)]
    bad = [f"{sentence(rng, 60)} you blithering nincompoop {sentence(rng, 5)}" for _ in range(80)]
    copies = [f"{text} again" for text in good[:40]]
    leaks = [f"{sentence(rng, 40)} {items[i % 5]} {sentence(rng, 40)}" for i in range(20)]
    texts = good + bad + copies + leaks
    docs = [(i, text, "ab"[i % 2], "en") for i, text in enumerate(texts)]
    docs.append((None, sentence(rng, 70), "a", "en"))
    labels = [(i, 1, int(300 <= i < 380)) for i in range(380)]
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", list(enumerate(items)), "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    judged = {}
    stage = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, run in corpus_pipeline.STAGES[:3]:
        run(spark, stage, str(tmp_path)).write.parquet(f"{tmp_path}/{len(judged)}")
        stage = spark.read.parquet(f"{tmp_path}/{len(judged)}")
        judged[name] = {r.doc_id for r in stage.select("doc_id").collect()}
    clean = {*range(300), None}
    assert judged["quality classifier"] == clean | {*range(380, 440)}
    assert judged["near duplicates"] == clean | {*range(420, 440)}
    assert judged["benchmark decontamination"] == clean
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.select("doc_id").collect()} <= clean
    places = sorted((r.shard, r.slot) for r in result.select("shard", "slot").collect())
    assert len(set(places)) == len(places) > 200 and max(shard for shard, _ in places) == 39
