"""Readers: declared table schemas, sales-file feeds, bulk file formats, JDBC and the SQL catalog."""
