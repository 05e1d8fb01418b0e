"""Sources and sinks: the survey's tables, the delivery log, raw-file decoding and ingestion."""
