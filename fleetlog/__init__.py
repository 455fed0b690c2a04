"""fleetlog: a Spark-native pipeline for Linux system logs from a fleet of hosts.

Log files are collected into per-type topics as one-line envelopes, parsed into one
fifteen-column record, landed in a staging table and one day-partitioned raw table per
log type, promoted day by day to a columnar analytics table, and reconciled across the
three layers.  Search, dashboard rollups, service monitoring and data-quality reports
run over the same tables.  Every step is a DataFrame transformation or a Spark job, so
batch and Structured Streaming share the code.
"""

__version__ = "0.1.0"
