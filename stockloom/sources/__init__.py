"""I/O for source system extracts and job output directories."""
