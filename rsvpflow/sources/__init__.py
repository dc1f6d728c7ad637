"""Sources and sinks: Parquet tables, the message log, feed files, CSV archive, reports."""
