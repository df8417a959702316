"""The named batch jobs, each a function of (spark, data_dir), with their reference SQL."""
