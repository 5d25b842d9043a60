"""Page reading: pagers, dirty markup, and rendered pages parsed back to their rows."""

import datetime as dt
import gc

import pyarrow as pa

from marketlake.functions import html_pages
from marketlake.functions.html_pages import read_page
from marketlake.operators import pages
from marketlake.sources.schemas import MARKET_PAGES

HEAD = ("<div class='subcnt_sise_item_top'><input value='f_a' checked><input value='f_b'><input></div>"
        "<div class='box_type_l'><table><thead><tr><th>N</th><th>종목명</th><th>현재가</th><th>PER</th>"
        "<th>토론실</th></tr></thead><tbody>")


def row(no, code, name, price, per, anchor_class="tltle"):
    return (f"<tr><td class='no'>{no}</td><td><a href='/item/main?code={code}' class='{anchor_class}'>{name}</a></td>"
            f"<td class='number'>\n\t\t{price}\n\t</td><td class='number'>{per}</td><td>x</td></tr>")


def read_listing(spark, html):
    """The judged listing of one page."""
    page = spark.createDataFrame([(1, "listing", "0", None, 1, dt.datetime(2024, 1, 2), html)], MARKET_PAGES)
    return pages.parse(page).first()["listing"]


def test_pager_and_empty_page(spark):
    assert read_page("listing", render([("000011", "Alpha", "1,500", "9.75")]))["pager_last"] == 3
    error = read_page("listing", "<p>Try again later")
    assert error["pager_last"] == 1
    listing = read_listing(spark, "<p>Try again later")
    assert not listing["has_table"] and not listing["rows"]


def test_listing_rows_with_dirty_markup(spark):
    body = (HEAD + row(1, "000011", "Alpha &amp; Beta", "1,500", "9.75")
            + "<tr><td colspan='5'></td></tr>"  # spacer row
            + row(2, "000012", "Gamma", "2,750", "31.4", anchor_class="title")  # wrong anchor class
            + row(3, "12345A", "Cut", "1", "2")  # letter ends the code
            + "<tr><td class='no'>4</td><td><a href='/item/main?code=000100' class='tltle'>Unclosed</a></td>"
              "<td class='number'>5,000<td class='number'>4.4</td><td>x</td></tr>"
            + "<tr><td class='no'>5</td><td><a href='/item/main?code=000200' class='tltle'>Short</a></td>"
              "<td class='number'>1</td></tr>"
            + "</tbody></table></div>")
    out = read_listing(spark, body)
    assert out["field_ids"] == ["f_a", "f_b", None]
    assert out["headers"] == ["종목명", "현재가", "PER"]
    got = [(r["stock_code"], dict(r["cells"])) for r in out["rows"]]
    assert got == [
        ("000011", {"종목명": "Alpha & Beta", "현재가": "1,500", "PER": "9.75"}),
        ("12345", {"종목명": "Cut", "현재가": "1", "PER": "2"}),
        ("000100", {"종목명": "Unclosed", "현재가": "5,000", "PER": "4.4"}),
    ]
    assert (out["candidates"], out["kept"]) == (5, 3)


def test_repeated_header_keeps_last_cell(spark):
    body = ("<div class='box_type_l'><table><thead><tr><th>N</th><th>종목명</th><th>PER</th><th>PER</th>"
            "<th>x</th></tr></thead><tbody>"
            "<tr><td class='no'>1</td><td><a class='tltle' href='?code=000001'>A</a></td>"
            "<td class='number'>1.0</td><td class='number'>2.0</td></tr></tbody></table></div>")
    (only,) = read_listing(spark, body)["rows"]
    assert dict(only["cells"]) == {"종목명": "A", "PER": "2.0"}


def test_sector_pages():
    index = ("<a href='/sise/sise_group_detail?type=upjong&amp;no=001'> 반도체 </a>"
             "<a href='/sise/sise_group_detail?type=upjong&amp;no=001'>반도체</a>"
             "<a href='/other?no=5'>x</a><a href='/sise/sise_group_detail?type=upjong'>no id</a>")
    assert [(e["sector_id"], e["sector_name"]) for e in read_page("sector_index", index)["index"]] == [
        ("001", "반도체"), ("001", "반도체")]
    detail = ("<a class='name_area' href='/item/main?code=000011'>\n  Alpha\n</a>"
              "<div class='name_area'><a href='/item/main?code=000012'>Inside div</a></div>"
              "<a href='/item/main?code=000013'>No class</a>")
    assert [(m["stock_code"], m["stock_name"]) for m in read_page("sector_detail", detail)["members"]] == [
        ("000011", "Alpha")]


def render(rows):
    """A listing page rendered from (code, name, price, per) rows, five rows per spacer."""
    body = HEAD
    for i, (code, name, price, per) in enumerate(rows, 1):
        body += row(i, code, name.replace("&", "&amp;"), price, per)
        if i % 5 == 0:
            body += "<tr><td colspan='5'>&nbsp;</td></tr>"
    return body + "</tbody></table></div><table><tr><td class='pgRR'><a href='?page=3'>e</a></td></tr></table>"


def test_rendered_pages_parse_back(spark):
    source = [(f"{i:06d}", f"Name {i} & Sons" if i % 3 else f"이름{i}", f"{i * 1000:,}", f"{i / 7:.2f}")
              for i in range(1, 23)]
    when = dt.datetime(2024, 1, 2, 16, 0)
    table = spark.createDataFrame(
        [(1, "listing", "0", None, 1, when, render(source[:12])), (2, "listing", "1", None, 2, when, render(source[12:])),
         (3, "listing", "1", None, 3, when, "<html>error</html>")], MARKET_PAGES)
    landed = pages.ingest_listing_pages(table, dt.datetime(2024, 1, 2, 17, 0))
    got = sorted((r.stock_code, r.stock_name, r.current_price, r.per, r.market_type) for r in landed.collect())
    want = sorted((c, n, p, e, "KOSPI" if i < 12 else "KOSDAQ") for i, (c, n, p, e) in enumerate(source))
    assert got == want
    planned = sorted((r.page_id, r.page_no) for r in pages.plan_pages(table).collect())
    assert planned == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1)]
    rejects = {r.page_id: (r.has_table, r.has_field_box) for r in pages.listing_page_rejects(table).collect()}
    assert rejects == {3: (False, False)}


def test_a_huge_pager_is_listed_without_huge_rows(spark):
    pager = "<table><tr><td class='pgRR'><a href='?page=2500500'>e</a></td></tr></table>"
    table = spark.createDataFrame([(1, "listing", "0", None, 1, dt.datetime(2024, 1, 2), pager)], MARKET_PAGES)
    numbers = pages.plan_pages(table).agg({"page_no": "sum"}).first()[0]
    assert numbers == 2500500 * 2500501 // 2


def test_newest_sector_crawl(spark):
    day1, day2 = dt.datetime(2024, 1, 2, 15), dt.datetime(2024, 1, 3, 15)
    idx = "<a href='sise_group_detail?no=101'>Chips</a><a href='sise_group_detail?no=102'>Banks</a>"
    member = "<a class='name_area' href='?code={}'>{}</a>"
    table = spark.createDataFrame([
        (1, "sector_index", None, None, 1, day1, "<a href='sise_group_detail?no=999'>Old</a>"),
        (2, "sector_index", None, None, 1, day2, idx),
        (3, "sector_detail", None, "101", 1, day2, member.format("000001", "A")),
        (4, "sector_detail", None, "101", 1, day2, member.format("000002", "B")),  # refetched, wins
        (5, "sector_detail", None, "102", 1, day2, ""),
        (6, "sector_detail", None, "999", 1, day1, member.format("000009", "Z")),
    ], MARKET_PAGES)
    got = sorted(tuple(r) for r in pages.ingest_sector_pages(table).collect())
    assert got == [("Chips", "000002", "B")]


def test_pages_of_one_batch_are_read_in_parts():
    html = "<table>" + "<tr><td>x</td></tr>" * 10_000 + "</table>"
    page = {"page_id": 0, "page_kind": "listing", "market_code": "0", "sector_id": None, "page_no": 1, "fetched_at": None, "html": html}
    batch = pa.RecordBatch.from_pylist([{**page, "page_id": i} for i in range(12)])
    parts = list(html_pages.parse_pages(iter([batch])))
    assert [i for part in parts for i in part.column("page_id").to_pylist()] == list(range(12))
    assert max(part.num_rows for part in parts) * len(html) < 2 * html_pages.HTML_AT_ONCE


def test_a_read_page_leaves_no_memory_behind():
    gc.collect()
    gc.disable()
    try:
        html_pages.read_page("listing", "<table><tr><td><a href='x'>y</a></td></tr></table>" * 100)
        assert gc.collect() < 100
    finally:
        gc.enable()
