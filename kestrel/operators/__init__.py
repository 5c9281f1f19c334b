"""Reusable DataFrame operators."""

from kestrel.operators.parse import (
    parse_access_log,
    parse_access_log_rejects,
    parse_adjacency,
    parse_adjacency_rejects,
    parse_json_coerce,
    parse_json_rejects,
    parse_json_strict,
    parse_pagecount_rejects,
    parse_pagecounts,
)
from kestrel.operators.grouped import average_by_key, lookup_join
from kestrel.operators.topk import rows_at_group_max, top_per_group
from kestrel.operators.correlation import correlation, moments, regression
from kestrel.operators.approx import approx_distinct, approx_quantiles
from kestrel.operators.graph import backtrack_paths, bfs, edges_from_adjacency, snapshots
from kestrel.operators.lineage import checkpoint_dir, materialize

__all__ = [
    "parse_access_log",
    "parse_access_log_rejects",
    "parse_adjacency",
    "parse_adjacency_rejects",
    "parse_json_coerce",
    "parse_json_rejects",
    "parse_json_strict",
    "parse_pagecount_rejects",
    "parse_pagecounts",
    "average_by_key",
    "lookup_join",
    "rows_at_group_max",
    "top_per_group",
    "correlation",
    "moments",
    "regression",
    "approx_distinct",
    "approx_quantiles",
    "backtrack_paths",
    "bfs",
    "edges_from_adjacency",
    "snapshots",
    "checkpoint_dir",
    "materialize",
]
