"""Readers, rule tables, submitted-sheet parsing and sinks."""

from cohortkit.sources.loader import AVRO_FORMAT, load_dataset, read_table

__all__ = ["AVRO_FORMAT", "load_dataset", "read_table"]
