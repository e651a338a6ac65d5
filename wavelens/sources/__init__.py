"""Sources and sinks: raw waves, stored tables, archives, pages, delimited text, JDBC."""
