"""Extraction over a table of fetched pages: listings, field options, pagers and sectors.

Pages are read once per job by ``functions.html_pages.parse_pages`` through ``mapInArrow``;
everything after that (exploding rows, renaming headers, picking the newest crawl, joining
sectors to their members) is DataFrame work. Parsing is partition-local, so it scales with
the number of pages and never gathers pages in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import market_of_code, stamp
from marketlake.functions.html_pages import PAGE_COLUMNS, PARSED_PAGE, parse_pages

# Source headers of the listing table and the landed listing column each one becomes.
LISTING_HEADERS = {
    "종목명": "stock_name",
    "현재가": "current_price",
    "전일비": "price_change",
    "등락률": "change_rate",
    "거래량": "volume",
    "시가총액": "market_cap",
    "매출액": "sales",
    "매출액증가율": "sales_growth",
    "영업이익": "operating_profit",
    "ROE": "roe",
    "PER": "per",
    "PBR": "pbr",
}
LANDED_LISTING_COLUMNS = (*LISTING_HEADERS.values(), "stock_code", "market_type")


def parse(pages: DataFrame) -> DataFrame:
    """One parsed record per page: ``PARSED_PAGE``, with the listing's table lines judged."""
    parsed = pages.select(*PAGE_COLUMNS, "html").mapInArrow(parse_pages, PARSED_PAGE)
    return parsed.withColumn("listing", F.when(F.col("listing").isNotNull(), judged_listing(F.col("listing"))))


def judged_listing(listing: Column) -> Column:
    """The stock rows of a listing table: how many there are, and those that can be read, numbered from 1.

    A line is a stock row if it has a numbering cell. It can be read if its stock link names a code and there is a value
    for every header between the first (the number) and the last (the discussion link).
    """
    def of_class(elements: Column, name: str) -> Column:
        return F.filter(elements, lambda e: F.array_contains(e["classes"], name))

    def stock_row(line: Column) -> Column:
        link = F.get(of_class(line["links"], "tltle"), F.lit(0))
        values = F.transform(of_class(line["cells"], "number"), lambda c: c["text"])
        return F.struct(F.regexp_extract(link["href"], "code=([0-9]+)", 1).alias("stock_code"),
                        F.concat(F.array(link["text"]), values).alias("values"))

    headers = F.slice(listing["headers"], F.lit(2), F.greatest(F.size(listing["headers"]) - 2, F.lit(0)))
    found = F.transform(F.filter(listing["lines"], lambda t: F.size(of_class(t["cells"], "no")) > 0), stock_row)
    read = F.filter(found, lambda r: (r["stock_code"] != "") & (F.size(r["values"]) == F.size(headers)))

    def by_header(values: Column) -> Column:  # of a repeated header the last value counts
        last = F.transform(F.array_distinct(headers), lambda h: F.get(
            values, (F.size(headers) - F.array_position(F.reverse(headers), h)).cast("int")))
        return F.map_from_arrays(F.array_distinct(headers), last)

    rows = F.transform(read, lambda r, i: F.struct((i + 1).alias("row_no"), r["stock_code"].alias("stock_code"),
                                                   by_header(r["values"]).alias("cells")))
    return F.struct(listing["has_table"].alias("has_table"), listing["has_field_box"].alias("has_field_box"),
                    listing["field_ids"].alias("field_ids"), headers.alias("headers"), rows.alias("rows"),
                    F.size(found).alias("candidates"), F.size(read).alias("kept"))


def of_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Pages of one kind: 'listing', 'sector_index' or 'sector_detail'."""
    return pages.filter(F.col("page_kind") == F.lit(kind))


def plan_pages(pages: DataFrame) -> DataFrame:
    """Every page number to fetch, from each listing page's pager (1 when it has none)."""
    parsed = parse(of_kind(pages, "listing"))
    # Thousands first, then the numbers within each, so that no row holds a huge array.
    last = F.coalesce(F.col("pager_last"), F.lit(1))
    blocks = parsed.select("page_id", "market_code", last.alias("last"),
                           F.explode(F.sequence(F.lit(0), last - 1, F.lit(1000))).alias("before"))
    return blocks.select("page_id", "market_code", F.explode(F.sequence(
        F.col("before") + 1, F.least(F.col("last"), F.col("before") + 1000))).alias("page_no"))


def field_ids(pages: DataFrame) -> DataFrame:
    """The field options of each listing page's option box, in page order."""
    parsed = parse(of_kind(pages, "listing"))
    return (parsed.select("page_id", F.posexplode("listing.field_ids").alias("pos", "field_id"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("pos"), "field_id"))


def _listing_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.select("page_id", "market_code", "fetched_at", F.explode("listing.rows").alias("r"))
            .select("page_id", "market_code", "fetched_at", "r.row_no", "r.stock_code", "r.cells"))


def listing_rows(pages: DataFrame) -> DataFrame:
    """Each kept stock row of every listing page: code plus header-to-cell map."""
    rows = _listing_rows(parse(of_kind(pages, "listing")))
    return rows.select("page_id", "row_no", "stock_code", "cells")


def listing_page_rejects(pages: DataFrame) -> DataFrame:
    """Listing pages that lost data: no table, no option box, or dropped stock rows."""
    parsed = parse(of_kind(pages, "listing"))
    has_table = F.coalesce(F.col("listing.has_table"), F.lit(False))
    has_box = F.coalesce(F.col("listing.has_field_box"), F.lit(False))
    kept = F.coalesce(F.col("listing.kept"), F.lit(0))
    dropped = F.coalesce(F.col("listing.candidates"), F.lit(0)) - kept
    out = parsed.select("page_id", has_table.alias("has_table"), has_box.alias("has_field_box"),
                        kept.cast("int").alias("kept_rows"), dropped.cast("int").alias("dropped_rows"))
    return out.filter(~F.col("has_table") | ~F.col("has_field_box") | (F.col("dropped_rows") > 0))


def lost_listing_data(pages: DataFrame) -> DataFrame:
    """What the listing landing cannot use, as rows (item, detail, reason): pages without a table and dropped rows."""
    rejects = listing_page_rejects(pages).where(~F.col("has_table") | (F.col("dropped_rows") > 0))
    reason = F.when(F.col("has_table"), "broken_rows").otherwise("no_table")
    return rejects.select(F.col("page_id").cast("string").alias("item"), F.col("dropped_rows").cast("string").alias("detail"),
                          reason.alias("reason"))


def rename_headers(rows: DataFrame) -> DataFrame:
    """Cells under the twelve known headers become landed listing columns; others are dropped."""
    named = [F.try_element_at("cells", F.lit(header)).alias(name) for header, name in LISTING_HEADERS.items()]
    return rows.select("*", *named, market_of_code("market_code").alias("market_type")).drop("cells")


def map_listing_headers(pages: DataFrame) -> DataFrame:
    """Listing rows keyed by page and row, renamed to the landed listing's columns."""
    rows = rename_headers(_listing_rows(parse(of_kind(pages, "listing"))))
    return rows.select("page_id", "row_no", "stock_code", "market_type", *LISTING_HEADERS.values())


def listing_records(pages: DataFrame) -> DataFrame:
    """Landed-listing records of every listing page, with page lineage for ordering."""
    return rename_headers(_listing_rows(parse(of_kind(pages, "listing"))))


def ingest_listing_pages(pages: DataFrame, now: dt.datetime) -> DataFrame:
    """Listing pages to landed listing rows, one per kept stock row, stamped ``now``.

    Pages without a listing table contribute nothing.
    """
    return listing_records(pages).select(*LANDED_LISTING_COLUMNS, stamp(now).alias("ingested_at"))


def sector_index(pages: DataFrame) -> DataFrame:
    """(sector id, sector name) entries of every sector index page, in page order."""
    parsed = parse(of_kind(pages, "sector_index"))
    return (parsed.select("page_id", F.explode("index").alias("e"))
            .select("page_id", "e.pos", "e.sector_id", "e.sector_name"))


def sector_members(pages: DataFrame) -> DataFrame:
    """Member stocks of every sector detail page, in page order."""
    parsed = parse(of_kind(pages, "sector_detail"))
    return (parsed.select("page_id", "sector_id", F.explode("members").alias("m"))
            .select("page_id", "sector_id", "m.pos", "m.stock_code", "m.stock_name"))


def newest_sector_crawl(pages: DataFrame) -> DataFrame:
    """Sector pages of the latest crawl day, one page per (page_kind, sector_id).

    The crawl day is the latest fetch date of the index pages; among pages of one kind and
    sector fetched that day the largest page_id wins. Both steps are aggregates whose results
    are one row and one row per sector, joined back on equalities.
    """
    sector_pages = pages.filter(F.col("page_kind").isin("sector_index", "sector_detail"))
    day = (of_kind(pages, "sector_index").agg(F.max(F.to_date("fetched_at")).alias("crawl_day")))
    that_day = sector_pages.join(day, F.to_date("fetched_at") == F.col("crawl_day")).drop("crawl_day")
    newest = that_day.groupBy("page_kind", "sector_id").agg(F.max("page_id").alias("page_id"))
    return that_day.join(newest.select("page_id"), "page_id", "left_semi")


def sector_crawl(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The newest crawl's index entries and their members, both by sector id, and the pages that could not be read."""
    newest = newest_sector_crawl(pages)
    index, details = parse(of_kind(newest, "sector_index")), parse(of_kind(newest, "sector_detail"))
    failed = index.union(details).where("error IS NOT NULL").select("page_id", "page_kind", "sector_id", "error")
    entries = index.select(F.explode("index").alias("e")).select("e.sector_id", "e.sector_name")
    members = (details.select("sector_id", F.explode("members").alias("m"))
               .select("sector_id", "m.stock_code", "m.stock_name"))
    return entries, members, failed


def sector_snapshot(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current sector membership snapshot, and the pages that could not be read.

    Each index entry meets the members of the detail page with its sector id; an entry listed
    twice gives its members twice.
    """
    entries, members, failed = sector_crawl(pages)
    return entries.join(members, "sector_id").select("sector_name", "stock_code", "stock_name"), failed


def ingest_sector_pages(pages: DataFrame) -> DataFrame:
    return sector_snapshot(pages)[0]
