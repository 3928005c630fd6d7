"""Writers for CSV files and relational databases."""
