"""Readers: delimited and JSON files, catalog tables, JDBC, workbooks and
wide-column cell exports."""
