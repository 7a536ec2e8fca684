"""I/O for files, tables and working directories."""
