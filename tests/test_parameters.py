"""Query parameters against pandas computations on the same tables."""

from __future__ import annotations

from conftest import data_dir
from threadscope.operators import activity
from threadscope.sources import tables


def _posts(spark, columns):
    return tables.posts(spark, data_dir("sf0.01"), columns)


def test_best_hour_with_a_minimum_post_count(spark):
    posts = _posts(spark, ("name", "community", "score", "created_utc"))
    got = {r["community"]: (r["best_hour"], r["posts"])
           for r in activity.best_hour_per_community(posts, min_posts=5).collect()}
    p = posts.toPandas().dropna(subset=["score", "created_utc"])
    p["hour"] = ((p["created_utc"] % 86400) // 3600).astype(int)
    g = p.groupby(["community", "hour"], dropna=False)["score"].agg(["size", "sum"]).reset_index()
    g = g[g["size"] >= 5]
    g["avg"] = g["sum"] / g["size"]
    expected = {}
    for community, rows in g.groupby("community", dropna=False):
        best = rows.sort_values(["avg", "hour"], ascending=[False, True]).iloc[0]
        expected[None if community != community else community] = (int(best["hour"]), int(best["size"]))
    assert got == expected


def test_top_communities_with_k(spark):
    posts = _posts(spark, ("author", "community"))
    got = [(r["rank"], r["community"]) for r in activity.top_communities(posts, k=7).collect()]
    p = posts.toPandas().dropna(subset=["community"])
    real = p[p["author"] != "[deleted]"]
    authors = real.groupby("community")["author"].nunique()
    per = p.groupby("community").size().to_frame("posts").join(authors.rename("authors")).fillna(0)
    per = per.reset_index().sort_values(["authors", "posts", "community"], ascending=[False, False, True])
    assert got == list(zip(range(1, 8), per["community"].head(7)))


def test_posts_in_years_for_several_years(spark):
    import datetime

    subs = tables.submissions(spark, data_dir("sf0.01"))
    got = sorted((r["name"], r["year"]) for r in activity.posts_in_years(subs, [2007, 2009, 2012]).collect())
    p = subs.select("name", "created_utc").toPandas().dropna()
    years = p["created_utc"].map(lambda t: datetime.datetime.fromtimestamp(int(t), datetime.timezone.utc).year)
    keep = p[years.isin([2007, 2009, 2012])]
    expected = sorted(zip(keep["name"], years[keep.index]))
    assert got == expected and got
    assert activity.posts_in_years(subs, []).count() == 0
