"""Sources and sinks: landing-folder listings, zip archives, delimited files,
staging tables and JDBC."""
