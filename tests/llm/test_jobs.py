"""Every corpus job on tables with NULLs and repeated rows, and on tables without rows."""

from __future__ import annotations

import tempfile

import pytest

from chanscope.llm import jobs

PER_DOCUMENT = [jobs.secret_report, jobs.personal_data_report, jobs.document_languages, jobs.near_duplicate_groups,
                jobs.source_mix, jobs.edit_likeness]


@pytest.fixture(scope="module")
def empty_root(spark, odd_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("documents", "pages", "embeddings", "conversations"):
        spark.read.parquet(f"{odd_root}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_per_document(spark, odd_root, empty_root, job):
    ids = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id")
    got = job(spark, odd_root).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in got) == sorted(
        (r["doc_id"] is None, r["doc_id"] or 0) for r in ids.collect())
    assert job(spark, empty_root).count() == 0


def test_other_jobs(spark, odd_root, empty_root):
    pages = spark.read.parquet(f"{odd_root}/pages.parquet")
    judged = jobs.page_verdicts(spark, odd_root)
    assert judged.count() == pages.count() and judged.where("verdict is null").count() == 0
    pieces = jobs.packed_pieces(spark, odd_root)
    assert pieces.where("length <= 0 or offset < 0 or offset + length > 4096").count() == 0
    chats = jobs.chat_texts(spark, odd_root)
    assert 0 < chats.count() <= spark.read.parquet(f"{odd_root}/conversations.parquet").select("conv_id").distinct().count()
    matches = jobs.nearest_vectors(spark, odd_root)
    assert matches.where("query_id is null or vec_id is null or rank not between 1 and 20").count() == 0
    for job in (jobs.page_verdicts, jobs.packed_pieces, jobs.chat_texts, jobs.nearest_vectors):
        assert job(spark, empty_root).count() == 0
