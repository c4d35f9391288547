"""Readers and writers: stored tables, landed feed files, result exports, JDBC."""
