"""Table readers, file scans and sinks, and JDBC import and export."""
