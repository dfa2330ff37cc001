"""Thread lifetimes against a brute-force computation in pandas."""

from __future__ import annotations

import numpy as np

from conftest import data_dir
from threadscope.plans import queries
from threadscope.sources import tables


def test_thread_lifetimes_against_pandas(spark):
    base = data_dir("sf0.01")
    got = queries.thread_lifetimes(spark, base).toPandas().set_index("link_id")
    c = tables.comments(spark, base, ["name", "link_id", "created_utc", "retrieved_on"]).toPandas()
    s = tables.submissions(spark, base, ["name", "created_utc", "retrieved_on"]).toPandas()
    c = c.sort_values("retrieved_on").groupby("name").tail(1)
    s = s.sort_values("retrieved_on").groupby("name").tail(1).rename(
        columns={"name": "link_id", "created_utc": "submission_utc"})[["link_id", "submission_utc"]]
    m = c.merge(s, on="link_id", how="left")
    assert len(got) == m["link_id"].nunique()
    for link, g in m.groupby("link_id"):
        row = got.loc[link]
        assert row["comments"] == len(g)
        assert row["first_comment_utc"] == g["created_utc"].min()
        assert row["last_comment_utc"] == g["created_utc"].max()
        delays = np.sort((g["created_utc"] - g["submission_utc"]).dropna().to_numpy())
        if len(delays) == 0:
            assert np.isnan(row["median_delay"]) or row["median_delay"] is None
            continue
        assert row["median_delay"] in set(delays.tolist())
        rank = np.searchsorted(delays, row["median_delay"], side="right")
        assert abs(rank - 0.5 * len(delays)) <= 1 + 0.01 * len(delays)
