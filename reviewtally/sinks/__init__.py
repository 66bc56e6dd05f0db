"""Output sinks: Parquet tables, the console and a connected viewer."""
