"""Spark analytics for discussion-forum data: scores by hour, keyword reply depth,
community recommendations and yearly archives, plus the jobs around them."""
