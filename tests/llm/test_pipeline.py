"""The corpus pipeline on repeated rows, rows without ids and an empty table. All texts are made up."""

import random

import corpus_pipeline
from tessera.llm.tables import SCHEMAS
from tessera.session import work_dir


def prose(seed, n=150):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(2, 8))) for _ in range(n)) + "."


def folder_with(spark, docs, items=()):
    folder = work_dir(spark, "test-corpus")
    rows = {"documents": [(i, t, "en", "s", len(t or "")) for i, t in docs], "labels": [], "benchmark": list(enumerate(items))}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_repeated_rows_keep_one_text_and_null_ids_are_judged(spark):
    item = prose(90, 30)
    texts = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (None, prose(3)), (None, prose(3)), (None, prose(2)), (None, prose(4) + " " + item),
             (5, prose(5) + " " + item), (6, None), (7, "")]
    folder = folder_with(spark, texts, [item])
    docs = corpus_pipeline.read(spark, folder, "documents")
    once = corpus_pipeline.distinct_documents(spark, docs, folder)
    kept = sorted((r.text or "") for r in once.collect())
    assert sorted({t for t in kept if t}) == sorted(t for t in kept if t) == sorted({t for _, t in texts if t})
    trimmed = corpus_pipeline.trimmed_documents(spark, once.where("doc_id < 5 or doc_id is null"), folder)
    assert {prose(1), prose(2), prose(3)} <= {r.text for r in trimmed.collect()}
    clean = {r.text for r in corpus_pipeline.clean_documents(spark, once, folder).collect()}
    assert prose(1) in clean and prose(3) in clean and not any(t and item in t for t in clean)


def test_an_empty_table_runs_and_a_second_call_continues(spark, monkeypatch):
    folder, out = folder_with(spark, []), work_dir(spark, "test-run")
    assert corpus_pipeline.run(spark, folder, out).count() == 0
    stopped = [(name, None) for name, _ in corpus_pipeline.STAGES]  # stored stages are not called again
    monkeypatch.setattr(corpus_pipeline, "STAGES", stopped)
    assert corpus_pipeline.run(spark, folder, out).count() == 0
