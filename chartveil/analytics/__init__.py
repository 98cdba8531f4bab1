"""Patient and clinical analytics computed from the extract."""
