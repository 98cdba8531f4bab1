"""DataFrame operators that Spark lacks, and skew-resistant versions of built-in ones."""
