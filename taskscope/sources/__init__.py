"""Readers of the audit tables and writers of query results."""
