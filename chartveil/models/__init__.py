"""Jobs that train models on the extract."""
