"""ridgeline: Spark jobs for three kinds of data work.

* a product-review warehouse: raw dumps to cleaned staging, a star schema with
  type-2 versioned dimensions, and reports over it;
* a bike-route report: ride counts and geodesic distance per station pair;
* a trade ingest: exchange poll responses to topic messages to a trades table,
  in batch and as Structured Streaming queries.

Every job is a plain function over DataFrames. Paths, run dates and table
locations are arguments; nothing is tied to one folder layout.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
