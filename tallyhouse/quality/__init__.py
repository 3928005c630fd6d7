"""Data quality reports on invalid inputs and on data dropped during a load."""
