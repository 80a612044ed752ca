"""Multi-job pipelines and the catalog of commands, queries and steps that can be run by name."""
