"""Generic `DataFrame -> DataFrame` operators. They are table-agnostic and take column names as arguments."""
