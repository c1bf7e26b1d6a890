"""Query plans: one function per result table, taking (spark, data_dir)."""
