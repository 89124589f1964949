"""Ready-to-run jobs: each takes a session and the folder holding the tables
(``order_lines.parquet``, ``customers.parquet``, ``products.parquet``,
``requests.parquet``, ``upload_lines.parquet``) and returns a DataFrame."""
