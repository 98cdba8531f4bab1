"""Data quality reports for extracts and releases, including the rows a release excludes."""
