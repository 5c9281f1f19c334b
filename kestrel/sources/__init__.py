"""Reading inputs and writing results."""

from kestrel.sources.tables import read_table
from kestrel.sources.text import scan_text
from kestrel.sources.csv import OBSERVATION_SCHEMA, OBSERVATION_SCHEMA_6, scan_csv
from kestrel.sources.connector import scan_connector_table
from kestrel.sources.sinks import sink_csv, sink_iteration_snapshot, sink_path, sink_sorted_text, sink_tsv

__all__ = [
    "read_table",
    "scan_text",
    "OBSERVATION_SCHEMA",
    "OBSERVATION_SCHEMA_6",
    "scan_csv",
    "scan_connector_table",
    "sink_iteration_snapshot",
    "sink_path",
    "sink_sorted_text",
    "sink_tsv",
]
