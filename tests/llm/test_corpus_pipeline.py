import os
import sys
from collections import Counter

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from pyspark.sql import functions as F

from demandgrid.llm.mixing import PASSES


def test_stages_keep_the_columns_and_take_effect(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    columns = docs.columns
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert result.where("not round_trip").count() == 0 and 0 < result.count() < 3 * docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.01")
        assert kept.columns == columns and kept.count() > 0.5 * docs.count(), name


def test_empty_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_root}/sf0.01").count() == 0, name


def test_null_and_repeated_ids_lose_no_text(spark):
    """Made-up texts: five unrelated ones without an id, five under one id, and copies of two of them."""
    texts = [" ".join(f"t{i}x{k}" for k in range(40)) for i in range(10)]
    rows = [(None if i < 5 else 7, t, "web") for i, t in enumerate(texts)] + [(None, texts[0], "web"), (8, texts[1], "web"), (9, texts[6] + " more", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    mixed = Counter(r["text"] for r in corpus_pipeline.mix_sources(spark, kept, "").collect())
    assert set(mixed) <= set(texts) and max(mixed.values()) <= PASSES


def test_cutting_repeats_leaves_other_characters_as_they_are(spark):
    """Made-up texts: the repeat begins and ends inside a character, and the second text holds U+FFFD of its own."""
    passage = " ".join(str(n * n) for n in range(100, 140))
    texts = [f"first \u00a9{passage}\u00e9 end", f"\ufffd second \u00e9{passage}\u00ea last \ufffd"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = corpus_pipeline.cut_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [texts[0], "\ufffd second  last \ufffd"]


def test_any_column_name(spark, data_root):
    """Made-up columns with names that the stages use themselves, or that need quoting, come through unchanged."""
    names = ["other", "other_text", "times", "copy", "kept", "taken", "mark", "row", "digest", "n_bytes", "n_removed", "n_spans", "no_text", "quality", "key", "a.b", "c`d"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/sf0.001")
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(row[c] == f"{c} {row['doc_id']}" for row in rows for c in names), name
    assert corpus_pipeline.tokenise(spark, docs, "").count() == docs.count()


def test_null_texts(spark):
    docs = spark.createDataFrame([(1, None, "web", None), (2, None, "web", None), (3, "", "web", 0)], "doc_id long, text string, source string, n_chars long")
    assert sorted(corpus_pipeline.cut_repeats(spark, docs, "").collect()) == sorted(docs.collect())
    assert corpus_pipeline.keep_one_of_each(spark, docs, "").count() == 3
