"""The batch jobs that build the lake's bronze, silver and gold tables, and the daily run."""
