"""DataFrame operators. Each takes and returns DataFrames and uses built-in
Spark SQL expressions, except the per-key state functions of the live
leaderboards and the per-partition frequent-items summaries."""
