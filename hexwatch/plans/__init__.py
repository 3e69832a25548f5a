"""End-to-end table jobs, each a function of (spark, folder of input tables)."""
