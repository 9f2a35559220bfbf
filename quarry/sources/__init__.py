"""Sources and sinks: table loading, delimited and Avro files, JDBC imports, landing zones."""
