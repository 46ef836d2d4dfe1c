"""Physical-plan checks: no cartesian products, Python only where it is needed."""

import pytest

from auditorium.plans import audience, friends, media, reviews

QUERIES = {
    audience: ["member_scan", "member_page_plan", "member_attributes", "audience_intersection", "cohort_sizes",
               "sex_split", "sex_distribution", "member_preview", "age_histogram", "top_cities", "top_ages",
               "city_share", "audience_comparison_report", "members_group_count", "bdate_quality",
               "approx_group_sizes", "approx_age_quantiles", "approx_top_cities", "member_pages_rejects"],
    friends: ["friend_scan", "friend_link_reciprocity", "top_degree_members", "private_profile_share"],
    media: ["photo_scan", "photo_page_plan", "photo_path", "album_progress", "photo_path_collisions",
            "album_size_mismatch", "album_ref", "fetch_summary", "album_download_resume",
            "single_album_download_plan", "photo_fetch"],
    reviews: ["review_extract", "review_total", "review_page_plan", "review_sentences", "marks_by_film",
              "sentiment_label", "sentiment_correlation"],
}
# Python runs on executors only to parse review HTML and to fetch photos.
PYTHON_ALLOWED = {"photo_fetch", *QUERIES[reviews]}
PYTHON_NODES = ("MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")
CASES = [(m, n) for m, names in QUERIES.items() for n in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_shape(spark, tables_dir, module, name):
    df = getattr(module, name)(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_group_filter_reaches_the_scan(spark, tables_dir):
    plan = audience.top_cities(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "In(group_id, [kinoman_daily,severny_kinoklub])" in plan or "kinoman_daily" in plan.split("PushedFilters")[1]
