"""All stages of the corpus pipeline on a small corpus, each with the effect it is there for."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
# Columns that operators also use for their own results.
SCHEMA = "doc_id long, text string, lang string, n_chars long, kept string, keep_id long, text_sha256 string, spans string, blob string, score double"


def _corpus():
    """Made-up prose; every third text is toxic by two made-up words. Copies, a near copy and a made-up credential follow."""
    rng = random.Random(8)

    def prose(n):
        return ["".join(rng.choice("abcdehilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]

    texts = {i: prose(rng.randint(30, 80)) for i in range(900)}
    for i in range(0, 900, 3):
        texts[i][5:5], texts[i][20:20] = ["vilezug"], ["quagzot"]
    near = list(texts[1])
    near[-1] = "changed"
    texts |= {1000: texts[2], 1001: near, 1002: prose(20) + ["password=abcdefghijklmnop"]}
    rows = {i: " ".join(words) for i, words in texts.items()} | {1003: None, 1004: ""}
    return [(i, t, "en", len(t or ""), "mine", 7, "mine", "mine", "mine", 0.5) for i, t in rows.items()]


def test_every_stage_takes_effect_and_keeps_columns(spark, tmp_path):
    docs = spark.createDataFrame(_corpus(), SCHEMA)
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
            assert docs.where("kept = 'mine' and keep_id = 7 and spans = 'mine' and text_sha256 = 'mine'").count() == docs.count()
        if name == "secrets":
            assert docs.where("doc_id = 1002").first().text.endswith(" [assign]")
    toxic, clean = set(range(0, 900, 3)), {i for i in range(900) if i % 3}
    assert len(left["toxicity"] & toxic) <= 30 and len(clean - left["toxicity"]) <= 30
    assert left["toxicity"] - left["exact_duplicates"] == {1000, 1004}
    assert left["exact_duplicates"] - left["near_duplicates"] == {1001}
    assert left["near_duplicates"] == left["secrets"] == left["packing"]


def test_an_empty_corpus_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.col("doc_id").isNotNull()).count() == 0
