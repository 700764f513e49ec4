"""Reading and writing: warehouse tables, raw CSV files, exports and JDBC."""
