"""forumlens: forum analytics on Spark.

Batch and streaming jobs over scraped forum data: post cleaning and
validation, author activity and keyword reports, the author
co-participation graph (ids, edges, components, triangles), extraction of
posts and links from stored web pages, the serving model of a dashboard and
sliding-window leaderboards over the post message log.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
