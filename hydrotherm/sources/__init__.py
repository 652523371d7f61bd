"""Sources and sinks: fixed-schema readers, fixed-width parsers, result tables, CSV, JDBC, merges."""
