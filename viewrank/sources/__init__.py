"""Readers for the job's inputs: landed tables, file streams and raw topic records."""
