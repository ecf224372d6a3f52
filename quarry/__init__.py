"""quarry: customer and activity analytics on Spark.

Table cleaning, profiling and keyed synchronisation; course, staff and
social-post reports; churn modelling; and a next-basket recommender built on
product clustering and nearest neighbours. Every operator is a DataFrame
transformation or an MLlib pipeline, so the work is planned by Catalyst and
runs on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
