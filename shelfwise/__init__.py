"""shelfwise: lending-library analytics on Apache Spark.

Catalogue, member, loan and request-log data of a lending library, processed
as DataFrame and Structured Streaming jobs: reports, listings, search,
data-quality checks, batch checkouts and returns, change capture, retention
jobs and traffic metrics.

Subpackages:
  sources    typed table scans, snapshots, loads, exports, command parsing
  functions  column expressions shared by the jobs (fees, text folding,
             validators, route patterns, key derivation)
  operators  DataFrame -> DataFrame building blocks
  plans      the named jobs: load tables from a folder, run operators
  streaming  request-log streams with checkpointed state
"""

__version__ = "0.1.0"
