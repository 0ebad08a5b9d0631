"""Prepare a training corpus from the ``documents`` table, stage by stage.

Every stage takes the documents the one before it kept.  All but the last
return the columns of ``documents``; the last returns the pieces of packed
training sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm import language, mixing, packing, personal_data, simhash
from chanscope.session import scratch_path
from chanscope.staging import discard, temporary_stages


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the recognised language and drop texts in no known one.

    A text goes when it has no letters, or when it falls into known pieces of
    fewer than two letters on average, as foreign scripts do.  Without any
    labelled text nothing can be judged, and everything stays.
    """
    models = language.learn(docs)
    if not models:
        return docs
    # A generated column is computed once, before the filter; a plain one would be computed for each use.
    judged = docs.select("*", F.inline(F.array(language.predict_language("text", models))).alias(
        "_lang", "_score", "_phrase_length"))
    known = judged.where((F.col("_lang") != language.UNKNOWN) & (F.col("_phrase_length") >= 2))
    return known.withColumn("lang", F.col("_lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows without an id can't stand for a group and stay, and repeated rows of one
    id are one document and stay together.
    """
    groups = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    selected = personal_data.learn_patterns(docs)
    found = personal_data.find_personal_data(docs, selected, out_col="_spans")
    return personal_data.redact(found, spans_col="_spans").withColumn(
        "n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of the mix; a document taken twice is there twice."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in training sequences of up to 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again.

    Only the last result stays in the shared work folder.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, function in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_stages(spark):
            kept = function(spark, docs, sf_dir)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
