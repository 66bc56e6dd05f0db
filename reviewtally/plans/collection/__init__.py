"""Jobs that export, import, sort, deduplicate and aggregate the stored review collection."""
