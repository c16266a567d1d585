"""tidetable: JSON event topics into analytics tables, on Spark.

Validates watch events into a day-partitioned history table, folds video
create/update/delete records into current search documents with an index
action feed, quarantines rejected records with their reasons, and looks
after the tables (provisioning, profiling, compaction, snapshot expiry).
Every transform is a DataFrame expression, so batch backfills and Structured
Streaming micro-batches share the same code.
"""

__version__ = "0.1.0"
