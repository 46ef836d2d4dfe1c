"""Review blocks from stored review-list pages.

The page markup is parsed on executors with the standard library's
``html.parser`` in a plain Python function: one pass per page, tracking open
elements so nested ``div`` elements stay inside their review block. Everything
after the parse (keys, marks, cleaning, deduplication) is Spark expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

BLOCK_CLASS = "reviewItem"
TITLE_CLASS = "sub_title"
COUNTER_CLASS = "all"
GOOD_VOTE_ID = r"li_good_.*_a"
BAD_VOTE_ID = r"li_bad.*_a"
# Elements of HTML that never have an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements of HTML whose start ends an open paragraph.
ENDS_PARAGRAPH = {"address", "blockquote", "div", "dl", "form", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre",
                  "table", "ul"}

PARSED_SCHEMA = (
    "has_counter boolean, counter_text string, "
    "blocks array<struct<pos:int, data_id:string, title:string, text:string, "
    "good_styled:boolean, bad_styled:boolean>>")


def _has_class(attrs: dict, word: str) -> bool:
    return word in (attrs.get("class") or "").split()


class ReviewPageParser(HTMLParser):
    """Single-pass extraction of review blocks and the review counter.

    An end tag also closes the elements left open inside it, and a review
    block may hold further blocks; each has its own title, text and votes. A
    paragraph left open ends where the next one, a table or a list starts.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.votes = {"good_styled": re.compile(GOOD_VOTE_ID), "bad_styled": re.compile(BAD_VOTE_ID)}
        self.blocks: list[dict] = []
        self.open_blocks: list[dict] = []
        self.open_texts: list[list[str]] = []
        self.open_elements: list[tuple[str, bool, bool]] = []  # tag, whether its text is kept, whether a block
        self.open_tags: Counter[str] = Counter()
        self.counter: list[str] | None = None

    def _fill(self, name: str, value) -> bool:
        """Set ``name`` in every open block that has none yet; False when all had one."""
        empty = [b for b in self.open_blocks if b[name] is None]
        for block in empty:
            block[name] = value
        return bool(empty)

    def handle_starttag(self, tag, attrs_list):
        attrs = dict(attrs_list)
        if tag in ENDS_PARAGRAPH:
            self.handle_endtag("p")
        text: list[str] = []
        kept = False
        if tag == "li":
            if self.counter is None and _has_class(attrs, COUNTER_CLASS):
                self.counter, kept = text, True
            for name, pattern in self.votes.items():
                if pattern.search(attrs.get("id") or ""):
                    self._fill(name, "style" in attrs)
        elif tag == "table":
            kept = self._fill("text", text)
        elif tag == "p" and _has_class(attrs, TITLE_CLASS):
            kept = self._fill("title", text)
        if tag in VOID_TAGS:
            return
        is_block = tag == "div" and _has_class(attrs, BLOCK_CLASS)
        if is_block:
            block = {"pos": len(self.blocks) + 1, "data_id": attrs.get("data-id"),
                     "title": None, "text": None, "good_styled": None, "bad_styled": None}
            self.blocks.append(block)
            self.open_blocks.append(block)
        if kept:
            self.open_texts.append(text)
        self.open_elements.append((tag, kept, is_block))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        closed = None
        while self.open_tags[tag] and closed != tag:
            closed, kept, is_block = self.open_elements.pop()
            self.open_tags[closed] -= 1
            if kept:
                self.open_texts.pop()
            if is_block:
                self.open_blocks.pop()

    def handle_data(self, data):
        for text in self.open_texts:
            text.append(data)


def _joined(parts: list[str] | None) -> str | None:
    return None if parts is None else "".join(parts)


def parse_review_page(html: str | None) -> tuple[bool, str | None, list[dict]]:
    """(has_counter, counter text, blocks) of one stored page."""
    parser = ReviewPageParser()
    if html:
        parser.feed(html)
    parser.close()
    blocks = [{**b, "title": _joined(b["title"]), "text": _joined(b["text"]),
               "good_styled": bool(b["good_styled"]), "bad_styled": bool(b["bad_styled"])} for b in parser.blocks]
    return parser.counter is not None, _joined(parser.counter), blocks


def parse_review_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page with its counter and an array of review blocks.

    Pages are long. Rows reach a plain Python function a hundred at a time,
    whereas Arrow batches hold up to 64 MB of pages, and several times that
    once parsed.
    """
    ship_package(pages.sparkSession)
    # Marked as nondeterministic so that no later filter makes Spark parse a page twice.
    parse = F.udf(parse_review_page, PARSED_SCHEMA, useArrow=False).asNondeterministic()
    return (pages.select("film_id", "page_no", "fetched_at", parse("html").alias("parsed"))
            .select("film_id", "page_no", "fetched_at", "parsed.*"))


def review_blocks(parsed_pages: DataFrame) -> DataFrame:
    """One row per block per stored page, repeats kept."""
    return (parsed_pages.select("film_id", "page_no", "fetched_at", F.explode("blocks").alias("b"))
            .select("film_id", "page_no", "fetched_at", F.col("b.pos").alias("pos"),
                    F.col("b.data_id").try_cast("bigint").alias("review_id"),
                    F.col("b.title").alias("title"), F.col("b.text").alias("text"),
                    F.col("b.good_styled").alias("good_styled"),
                    F.col("b.bad_styled").alias("bad_styled")))
