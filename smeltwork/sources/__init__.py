"""I/O for CSV directories, named tables, web pages and shared scratch storage."""
