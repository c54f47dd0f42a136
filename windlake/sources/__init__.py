"""Sources and sinks: Parquet tables, landing files, the message stream and
the operations database over JDBC."""
