"""Housing study pipelines that turn area-level DataFrames into result tables and output folders."""
