"""Readers and writers for table directories, JSON Lines exports, JSON documents and databases."""
