"""Readers: project tables, landed access logs, text, delimited records, JSON, files and JDBC."""
