"""The corpus pipeline: each stage's decisions take effect, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from marklake.llm.decontamination import find_contamination
from marklake.llm.near_duplicates import near_duplicate_groups

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_on_sample_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        outputs.append(docs)
    good, cut, single, clean, mixed = outputs
    assert all(o.columns == COLUMNS for o in outputs[:-1])

    kept = {r.doc_id for r in good.select("doc_id").collect()}
    assert sum(i in kept for i, q in labels.items() if q) > 0.95 * sum(labels.values())
    assert sum(i in kept for i, q in labels.items() if not q) < 0.1 * sum(not q for q in labels.values())
    before = {r.doc_id: r.text for r in good.collect()}
    for r in cut.collect():
        assert r.n_chars == len(r.text) <= len(before[r.doc_id])
    assert near_duplicate_groups(single).where("doc_id != component_id").count() == 0
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert find_contamination(clean, items).where("contaminated").count() == 0
    assert {r.doc_id for r in mixed.collect()} <= {r.doc_id for r in clean.collect()}


def test_distinct_clean_documents_pass_unchanged(spark, sf001):
    """Made-up texts without repeats, junk or benchmark passages: no filtering stage may touch them."""
    syllables = ["ra", "lo", "mi", "ten", "sa", "vor", "ke", "dun", "pe", "li"]
    word = lambda n: "".join(syllables[int(d)] for d in str(n * 7919 % 99991))
    texts = [". ".join(" ".join(word(i * 500 + j * 12 + k) for k in range(12)).capitalize() for j in range(20)) + "." for i in range(40)]
    rows = [(10_000 + i, t, "en", f"src{i % 3}", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert sorted(map(tuple, stage(spark, docs, sf001).collect())) == rows, name


def test_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert 0 < result.count() <= docs.count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0
