"""Jobs over the corpus tables: each reads a folder of tables and returns a report.

Tables: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url),
``embeddings`` (vec_id, embedding, label), ``benchmark`` (item_id, text),
``conversations`` (conv_id, turn, role, text) and ``settings_files`` (path, body).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm import (chat, codebooks, decontamination, fingerprint, importance, language, mixing, packing,
                           personal_data, secrets, simhash, topk, url_filter)
from chanscope.llm.successors import with_next
from chanscope.staging import stage

#: Sections of the sample sites that are kept or dropped as a whole.
PAGE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
              "net/es/": "block", "net/fr/": "block"}


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per checked kind, a digest of the checked spans, and all spans as text."""
    checked = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_joined(checked), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    found = _documents(spark, root).select("doc_id", secrets.find_secrets("text").alias("spans"))
    return _span_report(found, ("assign", "access", "hex"))


def secret_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Recall and precision of the secret scan on settings files with planted secrets, per file type.

    A planted secret is a run of letters, digits, ``_`` and ``-`` that ends in
    the first hex digits of its own MD5 sum, which the scan doesn't know.
    """
    files = spark.read.parquet(f"{root}/settings_files.parquet")
    kind = F.lower(F.regexp_extract("path", r"\.([^.]*)\z", 1))
    counts = files.select(F.coalesce(kind, F.lit("")).alias("kind"), secrets.compare_with_planted("body").alias("n"))
    total = counts.groupBy("kind").agg(F.count(F.lit(1)).alias("files"), *[
        F.sum(f"n.{c}").alias(c) for c in ("planted", "found", "reported", "correct")])
    return total.select("*", F.try_divide("found", "planted").alias("recall"),
                        F.try_divide("correct", "reported").alias("precision"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = _documents(spark, root).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_patterns(docs))
    return _span_report(found, tuple(personal_data.PATTERNS))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule or term counts behind it."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return pages.select("page_id", url_filter.judge_urls("url", PAGE_RULES).alias("judged")).select(
        "page_id", "judged.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fifth of them teaches nothing and serves to measure."""
    docs = _documents(spark, root).select("doc_id", "text", "lang").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    models = language.learn(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language.predict_language("text", models).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from each document, against its source's target."""
    return mixing.mix(_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation once, at its longest, as chat text."""
    return chat.format_conversations(spark.read.parquet(f"{root}/conversations.parquet"))


def edit_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How alike each document's digest is to that of an edited copy and of the next document.

    The edited copy has the last quarter of its characters replaced by as many
    from the start of the next document.
    """
    docs = _documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rarity = fingerprint.learn_rarity(docs)
    printed = docs.withColumn("fingerprint", fingerprint.fingerprint("text", rarity))
    pairs = with_next(printed, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = pairs.select("doc_id", n.cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint", F.concat(
        F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter)).alias("edited"))
    both = edited.withColumn("edited_fingerprint", fingerprint.fingerprint("edited", rarity))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprint.similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprint.similarity("fingerprint", "next_fingerprint").alias("near_next"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(_documents(spark, root)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_length", "step_group")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches for every twentieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight numbers of codebook entries, with the error it makes, alone and per label."""
    coded, books = codebooks.compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded, _ = stage(coded, "codes")
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands word for word in benchmark items, and in which."""
    found = decontamination.search(_documents(spark, root).select("doc_id", "text"),
                                   spark.read.parquet(f"{root}/benchmark.parquet"))
    places = F.flatten(F.transform("found.hits", lambda h: F.sequence(h["start"], h["stop"] - 1)))
    return found.select(
        "doc_id", "found.n_words", F.size(F.array_distinct(places)).cast("bigint").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"), "found.longest")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank if it is among the quarter drawn by it."""
    return importance.rank_documents(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
