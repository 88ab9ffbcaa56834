"""venuepulse: check-in analytics and venue recommendations on Apache Spark.

The package turns a location check-in service's tables (venues, members, a
directed social graph, ratings, historical check-ins and a live message feed)
into friend ratings, venue traffic, rankings, stays and recommendations.

Every operator is a function from DataFrames to a DataFrame, so the same
logic serves batch tables and, where Spark allows, streaming DataFrames.
"""

__version__ = "0.1.0"
