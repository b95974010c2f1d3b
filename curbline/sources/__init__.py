"""I/O for reading source files and writing tables and intermediate results."""
