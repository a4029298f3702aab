"""Named jobs, one module per domain. Each job takes (spark, data_dir)."""
