"""Reading and writing tables: JDBC, CSV with an optional byte-order mark,
and catalog databases and tables."""
