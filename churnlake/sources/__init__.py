"""Sources and sinks: raw Parquet tables, CSV deliveries and catalog tables and views."""
