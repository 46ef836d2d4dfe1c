import datetime as dt
import json


from auditorium.operators import audience as aud
from auditorium.operators import overlap
from auditorium.sources import members as src

T0 = dt.datetime(2022, 10, 1, 12, 0)
T1 = dt.datetime(2022, 10, 2, 12, 0)

# Invented member listings: names, ids and cities are made up for the test.
M6 = {"id": 6, "sex": 1, "bdate": "29.2.2000", "city": {"id": 1, "title": "North"}}
M5 = {"id": 5, "sex": 2, "bdate": "1.3.2000", "city": {"id": 1, "title": "North"}}
M4 = {"id": 4, "sex": 0, "bdate": "15.12", "city": {"id": 3, "title": ""}}
M3 = {"id": 3, "sex": 1, "city": {"id": 2, "title": "South"}}
M2 = {"id": 2, "sex": 2, "bdate": "1.1.1990", "city": {"id": 2, "title": "South"}}
M1 = {"id": 1, "sex": 2, "bdate": "31.2.1990", "city": {"id": 4, "title": "East"}}
GONE = {"id": 7, "first_name": "DELETED", "last_name": "", "deactivated": "deleted"}


def page(items, count=None):
    return json.dumps({"count": count if count is not None else len(items), "items": items})


def pages_frame(spark):
    rows = [
        ("A", 0, T0, page([M6, M5, M4, M3, M2])),
        ("A", 0, T0, page([M6, M5, M4, M3, M2])),                      # stored twice
        ("B", 0, T0, page([M6, dict(M5, city={"title": "Old"}), M4, M3, M1, GONE])),
        ("B", 0, T1, page([M6, M5, M4, M3, M1, GONE])),                  # later fetch wins
        ("B", 1000, T0, '{"error": {"error_code": 6, "error_msg": "rate"}}'),
        ("B", 1000, T1, '{"count": 3, "items": [{"id": 9'),             # cut off
        ("C", 0, T0, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, "group_id string, page_offset long, fetched_at timestamp_ntz, body string")


def test_members_deduplicate_and_quarantine(spark):
    pages = pages_frame(spark)
    members = {(r["group_id"], r["id"]): r for r in src.members(pages).collect()}
    assert len(members) == 5 + 6
    assert members[("B", 5)]["city_title"] == "North"
    assert members[("A", 4)]["city_title"] is None
    assert members[("B", 7)]["deactivated"] is True and members[("A", 6)]["deactivated"] is False
    rejects = {(r["group_id"], r["page_offset"], r["fetched_at"]): (r["reason"], r["error_code"], r["refetched"])
               for r in src.member_page_rejects(pages).collect()}
    assert rejects == {("B", 1000, T0): ("service_error", 6, False),
                       ("B", 1000, T1): ("unparsable", None, False),
                       ("C", 0, T0): ("no_items", None, False)}
    scan = src.member_scan(pages)
    assert scan.count() == 5 + 5 + 6 + 6
    assert scan.filter("group_id = 'B' AND id = 4").select("city_title").distinct().collect()[0][0] == ""


def test_repeated_pages_do_not_change_members(spark):
    pages = pages_frame(spark)
    once = src.members(pages)
    twice = src.members(pages.unionByName(pages))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_cohort_reports(spark):
    members = src.members(pages_frame(spark))
    cohorts = aud.cohorts(members, "A", "B")
    sizes = {r["cohort"]: r["members"] for r in aud.cohort_sizes(cohorts).collect()}
    assert sizes == {"A": 5, "B": 6, "both": 4}
    split = {r["cohort"]: r for r in aud.sex_split(cohorts).collect()}
    both = split["both"]
    assert (both["female"], both["not_female"], both["male"], both["unknown"]) == (2, 2, 1, 1)
    assert both["female_pct"] == 50.0
    top = [(r["rank"], r["city"], r["members"]) for r in
           aud.top_cities(cohorts, 2).filter("cohort = 'both'").orderBy("rank").collect()]
    assert top == [(1, "North", 2)]
    share = {(r["city"], r["is_other"]): r["members"] for r in
             aud.city_share(cohorts, 1).filter("cohort = 'both'").collect()}
    assert share == {("North", False): 2, ("Other", True): 2}
    ages = {r["id"]: r["age"] for r in aud.with_attributes(cohorts, dt.date(2023, 2, 28)).collect()}
    assert ages == {6: 23, 5: 22, 4: None, 3: None, 2: 33, 1: None, 7: None}


def test_empty_cohort_reports_zero(spark):
    members = src.members(pages_frame(spark))
    cohorts = aud.cohorts(members, "A", "missing_group")
    split = {r["cohort"]: r for r in aud.sex_split(cohorts).collect()}
    assert split["both"]["members"] == 0 and split["both"]["female_pct"] is None
    shares = aud.city_share(cohorts).filter("cohort = 'B'").collect()
    assert [(r["city"], r["members"], r["share_pct"]) for r in shares] == [("Other", 0, None)]


def test_age_histogram_matches_numpy(spark):
    import numpy as np
    ages = [18, 19, 19, 25, 40, 64, 64, 33, 20, 21]
    rows = [("A", i, 1, f"1.1.{2023 - a}", None) for i, a in enumerate(ages)]
    df = spark.createDataFrame(rows, "cohort string, id long, sex int, bdate string, city_title string")
    hist = aud.age_histogram(df, 25, dt.date(2023, 2, 1)).orderBy("bin").collect()
    counts, edges = np.histogram(ages, bins=25)
    assert [r["members"] for r in hist] == list(counts)
    assert [round(r["bin_lo"], 9) for r in hist] == [round(e, 9) for e in edges[:-1]]
    single = spark.createDataFrame([("A", 1, 2, "1.1.1990", None)], df.schema)
    one = aud.age_histogram(single, 25, dt.date(2023, 2, 1)).filter("members > 0").collect()
    assert [r["bin"] for r in one] == [12]


def test_overlap_all_pairs(spark):
    members = src.members(pages_frame(spark))
    exact = {(r["group_a"], r["group_b"]): (r["size_a"], r["size_b"], r["overlap"])
             for r in overlap.overlap_all_pairs(members).collect()}
    assert exact == {("A", "B"): (5, 6, 4)}
    approx = overlap.approx_overlap_all_pairs(members).collect()[0]
    assert approx["overlap_approx"] == 4.0 and abs(approx["jaccard_approx"] - 4 / 7) < 1e-9
    counts = {r["groups_joined"]: r["members"] for r in overlap.members_group_count(members).collect()}
    assert counts == {1: 3, 2: 4}
