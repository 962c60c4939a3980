"""Readers and writers for the tables and files that the jobs exchange."""
