"""DataFrame -> DataFrame building blocks over log lines, records and the catalog."""
