"""Jobs that assign pseudonyms and write research tables."""
