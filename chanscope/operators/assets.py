"""Image links in scraped pages, and fetching them in parallel.

Links come from a native ``regexp_extract_all`` over the page text; fetching
runs in ``mapInPandas`` on executors, spread by ``repartition`` so that
slow hosts do not serialise the job.  The fetcher is injectable (tests use
a local one; there is no network in tests).
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.operators.sampling import ordered_index
from chanscope.session import ship_by_value

# <img, blanks, src="...", then "/>" immediately: the exact tag form only.
IMG_TAG = r'<img[ \t\r\n\f]+src="([^"]*)"/>'
# The same tag with its part before the link as the group.
IMG_START = r'(<img[ \t\r\n\f]+src=")[^"]*"/>'

ship_by_value(__name__)


def page_base(url_col: str = "url"):
    """The page url up to (not including) the first '/' after '://'."""
    return F.regexp_extract(F.col(url_col), r"\A(.*?://[^/]*)", 1)


def extract_image_links(pages: DataFrame, as_of: int, html: str = "html",
                        pattern: str = IMG_TAG) -> DataFrame:
    """One row per matching tag, in order, repeats kept, with the absolute link."""
    links = pages.filter(F.col(html).isNotNull()).select(
        "page_id", page_base().alias("base"),
        F.posexplode(F.regexp_extract_all(F.col(html), F.lit(pattern), 1)).alias("pos", "link"))
    url = F.when(F.col("link").contains("http"), F.col("link")) \
        .otherwise(F.concat(F.col("base"), F.col("link")))
    return links.select("page_id", F.col("pos").cast("int").alias("pos"), url.alias("url")) \
        .withColumn("file_name", F.concat(F.lit(f"{as_of}_"),
                                          F.substring_index(F.col("url"), "/", -1)))


def stored_names(links: DataFrame) -> DataFrame:
    """Every distinct ``url`` with the name to store it under, ``stored``, which no other url has.

    Of the urls with one file name, the first in byte order keeps it, and the
    n-th gets ``n_`` in front.  They are numbered in one ordering of all urls,
    so a name that very many share is no harder than others.
    """
    placed = ordered_index(links.where("url is not null").select("file_name", "url").distinct(), ["file_name", "url"])
    first = placed.groupBy("file_name").agg(F.min("idx").alias("first"))
    n = F.col("idx") - F.col("first") + 1
    return placed.join(first, "file_name").select(
        "url", F.when(n == 1, F.col("file_name")).otherwise(F.concat(n.cast("string"), F.lit("_"), "file_name")).alias("stored"))


def offline_pages(pages: DataFrame, links: DataFrame, names: DataFrame) -> DataFrame:
    """Pages whose exact image tags point to stored files: (``page_id``, ``html``, ``images``).

    ``links`` are the pages' :func:`extract_image_links` and ``names`` their
    :func:`stored_names`.  All other text stays as it is.
    """
    files = links.join(names, "url", "left").groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "stored"))).alias("files"))
    # Tag i stands between texts i and i + 1.  A link that can't be stored, for lack of an address, stays.
    cut = pages.select("page_id", F.split("html", IMG_TAG).alias("texts"), F.regexp_extract_all(
        "html", F.lit(IMG_TAG)).alias("links"), F.regexp_extract_all("html", F.lit(IMG_START), 1).alias("starts"))
    tags = F.transform("starts", lambda start, i: F.concat(
        start, F.coalesce(F.get("files", i)["stored"], F.get("links", i)), F.lit('"/>'), F.get("texts", i + 1)))
    images = F.size(F.filter(F.coalesce("files", F.array().cast("array<struct<pos:int,stored:string>>")),
                             lambda x: x["stored"].isNotNull()))
    return cut.join(files, "page_id", "left").select(
        "page_id", F.concat(F.get("texts", F.lit(0)), F.array_join(tags, "")).alias("html"),
        images.cast("bigint").alias("images"))


Fetcher = Callable[[str], bytes]


def http_fetcher(timeout: float = 5.0) -> Fetcher:
    """A fetcher that downloads over HTTP(S); statuses of 400 and above are failures."""
    def fetch(url: str) -> bytes:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            if getattr(resp, "status", 200) >= 400:
                raise OSError(f"HTTP {resp.status}")
            return resp.read()
    return fetch


def fetch_assets(links: DataFrame, fetcher: Fetcher | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Fetch every address once and give its bytes to every link that has it.

    A failed fetch gives rows with success false and no bytes.  A task holds
    one file at a time.
    """
    fetch = fetcher or http_fetcher()

    def one(url: str) -> pd.DataFrame:
        try:
            content, error = fetch(url), None
        except Exception as exc:  # any failure becomes a failed row
            content, error = None, type(exc).__name__
        return pd.DataFrame({"url": [url], "content": [content], "success": [error is None], "error": [error]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from map(one, pdf["url"])

    n = partitions or int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = links.select("url").distinct().repartition(n, "url").mapInPandas(
        run, "url string, content binary, success boolean, error string").withColumnRenamed("url", "fetched")
    # A link whose address is NULL has a failed row too.
    return links.join(files, F.col("url").eqNullSafe(F.col("fetched"))).select("page_id", "pos", "url", "file_name", "content", "success", "error")
