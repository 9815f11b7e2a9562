"""ledgerlake: warehouse jobs for sales reporting, incremental person/account loads,
org-chart traversal, JSON order documents and versioned record history, written as
Spark DataFrame plans.

Layout:
    sources/    declared schemas, table readers, atomic table writers
    functions/  column expressions (JSON access, text matching, arrays, dates)
    operators/  reusable DataFrame operators (windows, latest-per-key, merges, graphs)
    plans/      the jobs: each takes a SparkSession and a tables folder
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
