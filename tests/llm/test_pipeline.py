"""The corpus pipeline on odd rows: NULLs, empty and long texts, repeated rows, clashing column names."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chanscope.staging import stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns of the caller's own, named like ones that the operators work with.
EXTRA = ["id", "code", "size", "target", "position", "component_id", "spans", "start", "best"]
VOCABULARY = {"en": "the river house under morning green walking about water stone their window",
              "de": "der fluss unter morgen haus gehen wasser stein ihre fenster zwischen schnell"}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choices(VOCABULARY[lang].split(), k=n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, lang, 60), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 30)]
    # The address is made up for the test.
    rows += [(100, rows[4][1], "en", "s0"), (101, sentence(rng, "en", 40) + " write to jo.doe@example.org", None, None),
             (102, None, None, None), (103, "", "en", "s1"), (104, "12345 !!", "en", "s1"),
             (105, sentence(rng, "de", 20_000), "de", "s2"), (None, sentence(rng, "en", 50), "en", "s0"),
             (106, sentence(rng, "de", 45), None, "s1"), (106, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    return stage(docs.select("*", *[F.lit("own").alias(c) for c in EXTRA]), "odd-documents")[0]


def test_every_stage_on_odd_rows(spark, documents):
    docs, seen = documents, {}
    for name, function in corpus_pipeline.STAGES:
        docs, _ = stage(function(spark, docs, ""), "odd-stage")
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == documents.columns
            assert all(r[c] == "own" for r in seen[name] for c in EXTRA)
    ids = {name: {r["doc_id"] for r in rows} for name, rows in seen.items()}
    clean = {*range(60), 101, 105, 106, None}
    assert ids["language"] == clean | {100}
    assert ids["near duplicates"] == clean
    assert ids["personal data"] == clean
    texts = {r["doc_id"]: r["text"] for r in seen["personal data"]}
    assert texts[101].endswith("write to <email>")
    assert {i: t for i, t in texts.items() if i != 101} == {
        r["doc_id"]: r["text"] for r in seen["near duplicates"] if r["doc_id"] != 101}
    assert ids["mix"] <= clean and ids["packing"] == ids["mix"]


def test_pipeline_without_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
