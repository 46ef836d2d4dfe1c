"""Review extraction compared with a tree-based reading of the same pages."""

import os
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq

from auditorium.plans import reviews as review_plans

VOID = {"br", "img", "meta", "hr", "input", "link", "wbr", "source", "area", "base", "col", "embed", "param",
        "track"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def has_word(node, attr, word):
    return word in (node.attrs.get(attr) or "").split()


def read_page(html):
    tb = TreeBuilder()
    tb.feed(html or "")
    tb.close()
    blocks = [n for n in tb.root.walk() if n.tag == "div" and has_word(n, "class", "reviewItem")]
    rows = []
    for pos, b in enumerate(blocks, 1):
        inner = list(b.walk())
        title = next((n.text() for n in inner if n.tag == "p" and has_word(n, "class", "sub_title")), None)
        text = next((n.text() for n in inner if n.tag == "table"), None)
        good = next((n for n in inner if n.tag == "li" and re.search(r"li_good_.*_a", n.attrs.get("id") or "")), None)
        bad = next((n for n in inner if n.tag == "li" and re.search(r"li_bad.*_a", n.attrs.get("id") or "")), None)
        data_id = b.attrs.get("data-id")
        review_id = int(data_id) if data_id is not None and re.fullmatch(r"\s*[+-]?\d+\s*", data_id) else None
        rows.append((pos, review_id, title, text, good is not None and "style" in good.attrs,
                     bad is not None and "style" in bad.attrs))
    return rows


def test_extraction_matches_tree_reading(spark, tables_dir):
    pages = pq.read_table(os.path.join(tables_dir, "review_pages.parquet")).to_pylist()
    want = set()
    for p in pages:
        for row in read_page(p["html"]):
            want.add((p["film_id"], p["page_no"], p["fetched_at"], *row))
    got = {(r["film_id"], r["page_no"], r["fetched_at"], r["pos"], r["review_id"], r["title"], r["text"],
            r["good_styled"], r["bad_styled"]) for r in review_plans.review_extract(spark, tables_dir).collect()}
    assert got == want
