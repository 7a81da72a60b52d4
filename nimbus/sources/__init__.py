"""Sources and sinks: input tables, warehouse layers, landed payloads, HTTP and JDBC."""
