"""Extracts the main text of web pages using a wrapper (page template) inferred from all pages of each host.

The wrapper separates a site's static text from its variable slots, which locates the page-specific content. Ads
and comments also vary between pages, so elements whose markup identifies them as such are excluded.

A null or empty page yields empty text. Pages whose URL is null or has no host share one wrapper. Every input row
produces a result; duplicate pages count only once during wrapper inference.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from stationlake.llm.arrays import slice_batches
from stationlake.llm.article_region import extract_article_blocks
from stationlake.llm.page_structure import read_page
from stationlake.llm.wrappers import (
    MAX_NODES,
    IndexedWrapper,
    align_nodes,
    from_json,
    to_json,
)
from stationlake.operators.combine import skew_safe_lookup
from stationlake.operators.salting import salted_lookup
from stationlake.sources.storage import materialize

# Number of wrappers aligned per step. Hosts with many pages are aligned by a distributed tree reduction.
FAN_IN = 32

# Number of pages that justifies shuffling another copy of a large wrapper.
_PAGES_PER_RUN = 128


def infer_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Infer one row (host, wrapper) per host from pages (url, html). Parse wrappers with ``wrappers.from_json``."""
    if fan_in < 2:
        raise ValueError("A step must align at least two wrappers")
    host_pages = pages.select(_url_host().alias("host"), "html")
    group_counts = materialize(
        host_pages.groupBy("host").agg(ceil(count("*") / fan_in).alias("groups")),
        "hosts",
    )
    wrappers = align_in_groups(host_pages, group_counts)
    max_groups = group_counts.agg(F.max("groups")).first()[0] or 1
    while max_groups > 1:
        wrappers = _aligned(wrappers.withColumn("group", expr(f"group div {fan_in}")))
        max_groups = -(-max_groups // fan_in)
    return materialize(wrappers.drop("group"), "wrappers")


def align_in_groups(host_pages: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Hash pages (host, html) into ``group_counts`` (host, groups) groups and align each to (host, group, wrapper).

    After a plain join on host, Spark would reuse that partitioning and align all of a host's groups in one task.
    """
    page_wrappers = skew_safe_lookup(
        host_pages.mapInArrow(_build_page_wrappers, "host string, wrapper string"),
        group_counts,
        ["host"],
    )
    return _aligned(
        page_wrappers.withColumn("group", pmod(xxhash64("wrapper"), "groups"))
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return one row (page_id, url, text) per page, with its article blocks in order, separated by blank lines.

    ``wrappers`` may come from an earlier crawl; by default they are inferred from ``pages``. If a host has no
    wrapper, extraction falls back to each page's own structure. The join is salted to spread hot hosts across tasks.
    """
    host_pages = pages.select("page_id", "url", _url_host().alias("host"), "html")
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    schema = host_pages.select("page_id", "url", col("html").alias("text")).schema
    is_large = (
        regexp_extract(substring("wrapper", 1, 20), r"\d+", 0).cast("long") > MAX_NODES
    )
    large_wrappers = wrappers.filter(is_large)

    # This join only flags pages that have a large wrapper. A separate path applies it, with equivalent results.
    wrapper_lookup = wrappers.select(
        "host",
        is_large.alias("is_large"),
        when(~is_large, col("wrapper")).alias("wrapper"),
    )
    joined = salted_lookup(host_pages, wrapper_lookup, "host", struct("page_id", "url"))
    articles = joined.filter("is_large IS NOT TRUE").mapInArrow(
        _extract_batches, schema
    )
    if large_wrappers.isEmpty():
        return articles
    return articles.unionByName(
        _interleave_wrappers_and_pages(host_pages, large_wrappers).mapInArrow(
            _extract_interleaved_batches, schema
        )
    )


def _interleave_wrappers_and_pages(
    host_pages: DataFrame, wrappers: DataFrame
) -> DataFrame:
    """Repartition the pages of the wrappers' hosts into salted runs, each preceded by a row holding its wrapper."""
    num_partitions = int(
        host_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    run_counts = host_pages.groupBy("host").agg(
        least(ceil(count("*") / _PAGES_PER_RUN), lit(num_partitions)).alias("runs")
    )
    run_counts = materialize(
        run_counts.join(wrappers, "host", "left_semi"), "large-hosts"
    )
    wrapper_rows = wrappers.join(run_counts, "host").withColumn(
        "run", explode(sequence(lit(0), col("runs") - 1))
    )
    salted_pages = host_pages.join(run_counts, "host").withColumn(
        "run", pmod(xxhash64("page_id", "url"), "runs")
    )
    rows = salted_pages.unionByName(wrapper_rows, allowMissingColumns=True).repartition(
        num_partitions, "host", "run"
    )
    return rows.sortWithinPartitions("host", "run", isnull("wrapper"))


def _url_host() -> Column:
    return lower(
        regexp_extract(
            coalesce("url", lit("")), r"^[^/?#]*//(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def _aligned(wrappers: DataFrame) -> DataFrame:
    def align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [
                to_json(align_nodes(list(map(from_json, members.as_py()))))
                for members in batch["members"]
            ]
            yield batch.drop_columns("members").append_column(
                "wrapper", pa.array(merged, pa.string())
            )

    groups = wrappers.groupBy("host", "group").agg(
        sort_array(collect_set("wrapper")).alias("members")
    )
    return groups.mapInArrow(align_groups, "host string, group long, wrapper string")


def _decode_html(batch: pa.RecordBatch) -> list[str]:
    return [
        (html or b"").decode(errors="replace")
        for html in batch["html"].cast(pa.large_binary()).to_pylist()
    ]


def _build_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        wrappers = [to_json(read_page(html).wrapper) for html in _decode_html(batch)]
        yield pa.record_batch({"host": batch["host"], "wrapper": wrappers})


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        encoded = batch["wrapper"].dictionary_encode()
        wrappers = dict(
            enumerate(
                IndexedWrapper(from_json(wrapper_json))
                for wrapper_json in encoded.dictionary.to_pylist()
            )
        )
        articles = list(
            map(
                _extract_article_text,
                _decode_html(batch),
                map(wrappers.get, encoded.indices.to_pylist()),
            )
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": articles}
        )


def _extract_interleaved_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrapper = None
    for batch in slice_batches(batches, "html"):
        articles = []
        for html, wrapper_json in zip(
            _decode_html(batch), batch["wrapper"].to_pylist()
        ):
            if wrapper_json is None:
                articles.append(_extract_article_text(html, wrapper))
            else:
                wrapper = IndexedWrapper(from_json(wrapper_json))
        pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield pages.append_column("text", pa.array(articles, pa.string()))


def _extract_article_text(html: str, wrapper: IndexedWrapper | None) -> str:
    page = read_page(html)
    return "\n\n".join(
        extract_article_blocks(page, wrapper and wrapper.as_met_by(page.wrapper))
    )
