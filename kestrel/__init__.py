"""kestrel: batch and streaming text, log and graph analytics on Spark DataFrames.

Every job is written as DataFrame / Spark SQL transformations so that Catalyst
can push filters and projections into the scans, pre-aggregate before shuffles
and keep the work inside whole-stage generated code.

Layout:
    kestrel.functions  column expressions (tokenizer, JSON field rules, log-line pattern, ...)
    kestrel.sources    reading tables, text, CSV and external stores; writing results
    kestrel.operators  reusable DataFrame -> DataFrame operators (parsers, top-k, statistics, graph search)
    kestrel.plans      the analytics jobs themselves, one module per data domain
    kestrel.streaming  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
