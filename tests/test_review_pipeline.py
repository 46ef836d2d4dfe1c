"""Review reports compared with a plain-Python pipeline over the same pages."""

import math
import os
import re
import statistics

import numpy as np
import pyarrow.parquet as pq

from auditorium.plans import reviews as R
from test_review_dom import TreeBuilder, has_word, read_page


def counter_total(html):
    tb = TreeBuilder()
    tb.feed(html or "")
    tb.close()
    li = next((n for n in tb.root.walk() if n.tag == "li" and has_word(n, "class", "all")), None)
    if li is None or ":" not in li.text():
        return None
    rest = li.text().split(":", 1)[1].strip()
    return int(rest) if re.fullmatch(r"[+-]?\d+", rest) else None


def python_reviews(tables_dir):
    pages = pq.read_table(os.path.join(tables_dir, "review_pages.parquet")).to_pylist()
    films = {f["film_id"]: f for f in pq.read_table(os.path.join(tables_dir, "films.parquet")).to_pylist()}
    parsed = [(p, read_page(p["html"])) for p in pages]
    latest = {}
    for p, blocks in parsed:
        if blocks:
            key = (p["film_id"], p["page_no"])
            latest[key] = max(latest.get(key, p["fetched_at"]), p["fetched_at"])
    best = {}
    for p, blocks in parsed:
        if not blocks or latest[(p["film_id"], p["page_no"])] != p["fetched_at"]:
            continue
        for pos, rid, title, text, good, bad in blocks:
            if rid is None:
                continue
            cand = ((p["page_no"], pos), p["film_id"], title, text, 1 if good else (-1 if bad else 0))
            if rid not in best or cand[0] < best[rid][0]:
                best[rid] = cand
    reviews = {}
    for rid, ((page_no, pos), film_id, title, text, mark) in best.items():
        clean = None if text is None else text.replace("\xa0", " ").replace("\n", " ").replace("\t", " ")
        reviews[rid] = dict(film_id=film_id, film_title=films.get(film_id, {}).get("title"), page_no=page_no,
                            pos=pos, title=title, text=clean, mark=mark)
    return pages, reviews


def sentences(text):
    if text is None:
        return []
    return [s.strip() for s in re.split(r"(?<=[.!?…])\s+", text) if s.strip()]


def probabilities(sentence):
    logits = [sentence.count("!"), sentence.count(","), sentence.count("?")]
    top = max(logits)
    exps = [math.exp(x - top) for x in logits]
    return [e / sum(exps) for e in exps]


def labels(reviews):
    out = {}
    for rid, r in reviews.items():
        probs = [probabilities(s) for s in sentences(r["text"])]
        if not probs:
            out[rid] = (0, None, None, None, None)
            continue
        med = [statistics.median(p[i] for p in probs) for i in range(3)]
        p, n, q = (round(v, 9) for v in med)
        result = 1 if p >= n and p >= q else (0 if n >= q else -1)
        out[rid] = (len(probs), *med, result)
    return out


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_review_tables(spark, tables_dir):
    pages, reviews = python_reviews(tables_dir)
    got = {r["review_id"]: r.asDict() for r in R.load_reviews(spark, tables_dir).collect()}
    assert set(got) == set(reviews)
    for rid, r in reviews.items():
        g = got[rid]
        assert (g["film_id"], g["film_title"], g["page_no"], g["pos"], g["title"], g["text"], g["mark"]) == \
            (r["film_id"], r["film_title"], r["page_no"], r["pos"], r["title"], r["text"], r["mark"])
    totals = {(r["film_id"], r["page_no"], r["fetched_at"]): r["declared_total"]
              for r in R.review_total(spark, tables_dir).collect()}
    assert totals == {(p["film_id"], p["page_no"], p["fetched_at"]): counter_total(p["html"]) for p in pages}
    sents = {(r["review_id"], r["sentence_pos"]): r["sentence"] for r in R.review_sentences(spark, tables_dir).collect()}
    assert sents == {(rid, i): s for rid, r in reviews.items() for i, s in enumerate(sentences(r["text"]), 1)}


def test_scores_labels_and_reports(spark, tables_dir):
    _, reviews = python_reviews(tables_dir)
    want = labels(reviews)
    med = {r["review_id"]: r for r in R.review_sentence_medians(spark, tables_dir).collect()}
    lab = {r["review_id"]: r["result"] for r in R.sentiment_label(spark, tables_dir).collect()}
    for rid, (n, p, q_n, q, result) in want.items():
        assert med[rid]["n_sentences"] == n
        assert close(med[rid]["positive"], p) and close(med[rid]["neutral"], q_n) and close(med[rid]["negative"], q)
        assert lab[rid] == result
    marks = [r["mark"] for r in reviews.values()]
    d = R.review_mark_describe(spark, tables_dir).collect()[0]
    assert d["count"] == len(marks) and close(d["mean"], float(np.mean(marks)))
    assert close(d["q25"], float(np.percentile(marks, 25))) and close(d["q75"], float(np.percentile(marks, 75)))
    by_film = {}
    for rid, r in reviews.items():
        key = (r["film_id"], want[rid][4])
        by_film[key] = by_film.get(key, 0) + 1
    assert {(r["film_id"], r["result"]): r["reviews"] for r in R.results_by_film(spark, tables_dir).collect()} == by_film
    corr = {(r["x"], r["y"]): r["r"] for r in R.sentiment_correlation(spark, tables_dir).collect()}
    cols = {"mark": lambda rid: reviews[rid]["mark"], "positive": lambda rid: want[rid][1],
            "neutral": lambda rid: want[rid][2], "negative": lambda rid: want[rid][3],
            "result": lambda rid: want[rid][4]}
    for (x, y), r in corr.items():
        pairs = [(cols[x](rid), cols[y](rid)) for rid in reviews]
        pairs = [(a, b) for a, b in pairs if a is not None and b is not None]
        xs, ys = np.array([a for a, _ in pairs], float), np.array([b for _, b in pairs], float)
        if len(pairs) < 2 or xs.std() == 0 or ys.std() == 0:
            assert r is None
        else:
            assert abs(r - np.corrcoef(xs, ys)[0, 1]) < 1e-9


def test_page_plans_checks_and_counts(spark, tables_dir):
    pages, reviews = python_reviews(tables_dir)
    films = {f["film_id"]: f for f in pq.read_table(os.path.join(tables_dir, "films.parquet")).to_pylist()}
    latest_total = {}
    for p in pages:
        n = counter_total(p["html"])
        if n is not None and (p["film_id"] not in latest_total or p["fetched_at"] > latest_total[p["film_id"]][0]):
            latest_total[p["film_id"]] = (p["fetched_at"], n)
    plan = {(r["film_id"], r["page_no"]): r["url"] for r in R.review_page_plan(spark, tables_dir).collect()}
    assert plan == {(f, i): f"{films[f]['url']}page/{i}/" for f, (_, n) in latest_total.items() if f in films
                    for i in range(1, n // 200 + 2)}
    extracted = {}
    for r in reviews.values():
        extracted[r["film_id"]] = extracted.get(r["film_id"], 0) + 1
    check = {r["film_id"]: (r["declared"], r["extracted"], r["missing"]) for r in R.review_total_check(spark, tables_dir).collect()}
    want = {}
    for f in set(latest_total) | set(extracted):
        declared = latest_total[f][1] if f in latest_total else None
        want[f] = (declared, extracted.get(f, 0), None if declared is None else declared - extracted.get(f, 0))
    assert check == want
    with_blocks = {}
    for p in pages:
        if read_page(p["html"]):
            key = (p["film_id"], p["page_no"])
            with_blocks[key] = max(with_blocks.get(key, p["fetched_at"]), p["fetched_at"])
    rejects = {(r["film_id"], r["page_no"], r["fetched_at"]): r["refetched"]
               for r in R.review_pages_rejects(spark, tables_dir).collect()}
    assert rejects == {(p["film_id"], p["page_no"], p["fetched_at"]):
                       with_blocks.get((p["film_id"], p["page_no"]), p["fetched_at"]) > p["fetched_at"]
                       for p in pages if not read_page(p["html"])}
    marks = {}
    for r in reviews.values():
        marks[(r["film_id"], r["mark"])] = marks.get((r["film_id"], r["mark"]), 0) + 1
    assert {(r["film_id"], r["mark"]): r["reviews"] for r in R.marks_by_film(spark, tables_dir).collect()} == marks
    want_labels = labels(reviews)
    cross = {}
    for rid, r in reviews.items():
        key = (r["mark"], want_labels[rid][4])
        cross[key] = cross.get(key, 0) + 1
    got = {(r["mark"], r["result"]): (r["reviews"], r["share"]) for r in R.mark_result_confusion(spark, tables_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == cross
    assert all(close(v[1], v[0] / len(reviews)) for v in got.values())
