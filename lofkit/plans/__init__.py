"""End-to-end jobs over named input tables; each takes (spark, tables_dir, ...)."""
