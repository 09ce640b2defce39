"""Readers and writers for typed tables, incoming files, and tables that support replacing rows by key."""
