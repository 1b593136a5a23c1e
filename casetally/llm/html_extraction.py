"""Extract the main text of web pages using per-host wrapper induction.

Each page is reduced to a structural outline without its text. A per-host frequency count finds
recurring texts and class names. The outlines of a host with n pages are then hash-partitioned into
sqrt(n) groups and generalised in sorted order, and the groups are merged the same way. This spreads
large hosts across tasks and makes the wrappers independent of the input partitioning.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm import wrappers
from casetally.llm.batches import Rows, map_rows
from casetally.llm.frames import (
    passthrough_columns,
    stored,
    materialize_with_cleanup,
    text_or_empty,
)
from casetally.llm.html_blocks import parse_blocks
from casetally.llm.main_text import extract_main_text
from casetally.llm.page_parts import TEMPLATE_SHARE
from casetally.operators.joins import lookup, stack
from casetally.operators.skew import measure_key_distribution

# Class names on less than this fraction of a host's pages are ignored as likely auto-generated.
_NAME_SHARE = 0.02
_MAX_CACHED_HOSTS = 256
_BROADCAST_BYTES = 32 * 2**20


def learn_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Infer a JSON ``wrapper`` from all pages of each ``host`` and materialize one row per host.

    Pages with no host or no blocks are skipped; a wrapper fully matches its host's other pages.
    Duplicate rows each count towards the template threshold. Empty input returns no rows.
    """

    def merge_pages(rows: Rows) -> Rows:
        for (host, _), group in groupby(rows, itemgetter(0, 1)):
            frequent_keys = set(json.loads(next(group)[-1]))
            outlines = (
                wrappers.loads(raw, frequent_keys, copies) for *_, copies, raw in group
            )
            if first := next(outlines, None):
                yield host, wrappers.dumps(reduce(wrappers.generalise, outlines, first))

    def merge_groups(rows: Rows) -> Rows:
        for host, group in groupby(rows, itemgetter(0)):
            merged = reduce(
                wrappers.generalise, (wrappers.loads(raw) for _, raw in group)
            )
            yield host, wrappers.dumps(merged, TEMPLATE_SHARE * merged.count)

    def build() -> DataFrame:
        groups = _group_outlines(
            stored(_extract_outlines(pages, url, html), "page-outlines")
        )
        partial_wrappers = map_rows(groups, merge_pages, ["host"], "wrapper string")
        sorted_df = partial_wrappers.repartition("host").sortWithinPartitions(
            "host", "wrapper"
        )
        return map_rows(sorted_df, merge_groups, ["host"], "wrapper string")

    return materialize_with_cleanup(build, "wrappers")


def extract_text(
    pages: DataFrame,
    wrappers_df: DataFrame,
    url: str = "url",
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns and the article ``text``, replacing any column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Every row gets a result, even for very long or malformed pages; null or empty
    HTML yields an empty string. If a host has no wrapper in ``wrappers_df``, one is derived from
    the page itself. Empty input returns no rows.
    """
    keep_cols = passthrough_columns(
        keep, ["text", "_host", "_piece", "_is_page", "_source"]
    )
    rows = pages.select(
        *keep_cols,
        _host(url).alias("_host"),
        F.lit(True).alias("_is_page"),
        text_or_empty(html).alias("_source"),
    )
    table = wrappers_df.selectExpr("host AS _host", "wrapper AS _source")
    is_small = _fits_broadcast(table)
    broadcast = pages.sparkSession.sparkContext.broadcast(
        dict(table.collect()) if is_small else {}
    )

    def extract_partition(rows: Rows) -> Rows:
        cache: dict[str, wrappers.Term] = {}
        json_by_host = broadcast.value
        for *values, host, is_page, source in rows:
            if not is_page:
                json_by_host = {host: source}
                continue
            if json_by_host.get(host) and host not in cache:
                if len(cache) >= _MAX_CACHED_HOSTS or not is_small:
                    cache = {}
                cache[host] = wrappers.loads(json_by_host[host])
            page = parse_blocks(source)
            yield *values, extract_main_text(
                page, cache.get(host) or wrappers.wrapper_from_page(page)
            )

    rows = rows if is_small else _colocate_with_wrappers(rows, table)
    return map_rows(rows, extract_partition, rows.columns[:-3], "text string")


def _colocate_with_wrappers(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Partition pages by host, salting skewed hosts, and sort each wrapper before its pages."""
    distribution = measure_key_distribution(rows, ["_host"])
    n_salts = distribution.piece_count() if distribution.pieces else F.lit(1)
    salted = rows.withColumn("_piece", F.pmod(F.xxhash64("*"), n_salts))
    replicas = table.withColumn("_piece", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    combined = stack(salted, replicas.withColumn("_is_page", F.lit(False))).repartition(
        "_host", "_piece"
    )
    return combined.sortWithinPartitions("_host", "_is_page").drop("_piece")


def _extract_outlines(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Return each page's outline (a single-page wrapper) and the keys of its texts and names."""

    def build_outlines(rows: Rows) -> Rows:
        for host, source in rows:
            if (outline := wrappers.wrapper_from_page(parse_blocks(source))).children:
                yield host, wrappers.get_page_keys(outline), wrappers.dumps(outline)

    rows = pages.select(_host(url).alias("host"), text_or_empty(html).alias("html"))
    return map_rows(
        rows.filter("host <> ''"),
        build_outlines,
        ["host"],
        "keys array<long>, outline string",
    )


def _group_outlines(outlines: DataFrame) -> DataFrame:
    """Partition the distinct outlines by ``host`` and ``group``.

    Each group starts with a header row that lists the host's frequent keys.
    """
    host_sizes = (
        outlines.groupBy("host").count().withColumn("groups", F.ceil(F.sqrt("count")))
    )
    host_sizes = stored(host_sizes, "host-sizes")
    keys = outlines.select("host", F.explode("keys").alias("key"))
    key_counts = keys.groupBy("host", "key").agg(F.count("*").alias("pages"))
    is_frequent = f"pages >= IF(key < 0, {_NAME_SHARE}D, {TEMPLATE_SHARE}D) * count"
    frequent = _join_by_host(
        key_counts.filter("pages > 1 OR key < 0"), host_sizes
    ).filter(is_frequent)
    keys_by_host = frequent.groupBy("host").agg(F.collect_list("key").alias("keys"))
    headers = host_sizes.join(keys_by_host, "host", "left").selectExpr(
        "host",
        "explode(sequence(0, groups - 1)) AS group",
        "0L AS copies",
        "coalesce(to_json(keys), '[]') AS outline",
    )
    distinct = outlines.groupBy("host", "outline").agg(F.count("*").alias("copies"))
    group_expr = "pmod(xxhash64(outline), groups)"
    rows = headers.union(
        _join_by_host(distinct, host_sizes).selectExpr(
            "host", group_expr, "copies", "outline"
        )
    )
    return rows.repartition("host", "group").sortWithinPartitions(rows.columns)


def _join_by_host(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``rows`` to a table with one row per host: broadcast if small, otherwise salted."""
    if _fits_broadcast(table):
        return lookup(rows, F.broadcast(table), ["host"])
    return lookup(rows, table, ["host"], salt_by="*")


def _fits_broadcast(table: DataFrame) -> bool:
    row_bytes = 64 + sum(
        F.octet_length(F.col(name).cast("string")) for name in table.columns
    )
    return (table.select(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES


def _host(url: str) -> Column:
    host_pattern = r"^\s*+(?:(?:[a-zA-Z][\w+.-]*+:)?//)?+(?:[^/?#@]*+@)?+([^/?#:]*+)"
    return F.lower(F.regexp_extract(text_or_empty(url), host_pattern, 1))
