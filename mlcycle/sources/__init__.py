"""Readers and writers: tables, landed CSV, exports and request bodies."""
