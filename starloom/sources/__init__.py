"""I/O for the declared source tables and for CSV, JSON and Excel files."""
