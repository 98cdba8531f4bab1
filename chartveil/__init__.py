"""De-identified research tables from hospital record extracts, on Apache Spark."""
