"""I/O for input tables, output directories, CSV files and shared scratch space."""
