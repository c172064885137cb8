"""Data quality monitoring for landed files, bronze loads and the validation log."""
