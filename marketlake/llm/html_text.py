"""Main text of web pages by composite text density.

Every element gets the number of its characters per tag, lowered where much of the text is links. The
densities of an element's children are summed. The article is the subtree with the largest sum among
those at least as dense as the sparsest element on the way from the body to the densest one.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import read

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?|<[!?][^>]*>?", re.S)
# Elements without content, elements whose content is not page text, and elements that are no part of
# an article.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title iframe svg math".split())
ASIDE = frozenset("nav header footer aside form button select menu dialog head".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# A word in a class, id or role that marks such a part.
NOTICE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|sidebar|side|footer|header|"
                    r"masthead|breadcrumbs?|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|social|"
                    r"related|recommended|comments?|comment-?list|replies|disqus|pagination|pager|login|search|"
                    r"complementary|contentinfo|navigation)(?=$|[\s_-])", re.I)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")
# An element of these kinds ends when the next one of its kind opens.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    """An element: its text pieces and children in page order, and the totals of its subtree."""

    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, aside: bool):
        self.tag, self.parent, self.aside, self.parts = tag, parent, aside, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def parse(html: str) -> tuple[Node, list[Node]]:
    """The element tree and all elements, parents first. Unclosed and stray tags are tolerated."""
    root = here = Node("html", None, False)
    nodes, at = [root], 0
    while at < len(html):
        mark = html.find("<", at)
        if mark < 0:
            mark = len(html)
        if mark > at:
            here.parts.append(unescape(html[at:mark]))
        found = TOKEN.match(html, mark)
        if not found:
            if mark < len(html):
                here.parts.append("<")
            at = mark + 1
            continue
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found[1]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            here = node.parent or here
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in CLOSES:
            node = here
            while node.parent and (node.tag in INLINE or node.tag in CLOSES[tag]):
                if node.tag in CLOSES[tag]:
                    here = node.parent
                node = node.parent
        names = " ".join(a or b or c for a, b, c in MARKS.findall(found[3])) if found[3] else ""
        node = Node(tag, here, tag in ASIDE or bool(names and tag not in ("article", "main") and NOTICE.search(names)))
        here.parts.append(node)
        nodes.append(node)
        if tag not in VOID and not found[3].endswith("/"):
            here = node
    return root, nodes


def main_element(root: Node, nodes: list[Node]) -> Node:
    """The subtree with the largest density sum; parts that are no article text count nothing."""
    for node in reversed(nodes):
        if node.aside:
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            node.density = node.total = 0.0
            continue
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.aside:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        if node.aside or not node.chars:
            continue
        plain = node.chars / max(1, node.tags)
        other = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / other * node.link_chars + share * node.chars + math.e)
        links = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
        node.density = plain * max(0.0, math.log(max(links, 1.0), base)) if node.link_chars else plain
    for node in nodes:
        # Text that stands in an element itself counts like one more child.
        node.total = sum(len(p.strip()) if isinstance(p, str) else p.density for p in node.parts)
    shown = [n for n in nodes if not n.aside]
    node = max(shown, key=lambda n: n.density)
    threshold = node.density
    while node:
        threshold, node = min(threshold, node.density), node.parent
    best = max((n for n in shown if n.density >= threshold), key=lambda n: n.total)
    # An article in sections: go out to the article element, or while the surroundings are as dense.
    node = best
    while node.parent and node.tag not in ("article", "main"):
        node = node.parent
    if node.tag in ("article", "main"):
        return node
    while best.parent and best.parent.density >= max(threshold, best.density / 2):
        best = best.parent
    return best


def text_of(node: Node) -> str:
    """The element's text: white space single inside blocks, blocks in page order joined by a space."""
    out: list[str] = []
    stack: list = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.aside:
            if part.tag not in INLINE:
                out.append(" ")
                stack.append(" ")
            stack.extend(reversed(part.parts))
    return SPACE.sub(" ", "".join(out)).strip()


def main_text(html: str | None) -> str:
    """The article text of one page; empty if the page is null, empty or has no text."""
    if not html:
        return ""
    return text_of(main_element(*parse(html)))


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of each row; nulls and repeated rows are treated like others."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page with its main text and the text's length in characters."""
    return with_main_text(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
