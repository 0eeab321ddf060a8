"""tessera: composable Spark DataFrame jobs for log, comment, weather, page-view,
text, graph, stream and model workloads.

Every operator takes and returns DataFrames built from built-in Spark SQL
expressions, so Catalyst can prune columns, push filters into scans and pick
the join strategy. Job functions in :mod:`tessera.plans` wire sources,
operators and sinks together.
"""

__all__ = ["session"]
