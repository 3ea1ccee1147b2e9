"""Writers for report tables, serving tables, JDBC databases and message topics."""
