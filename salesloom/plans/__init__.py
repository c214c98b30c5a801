"""Predefined queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Queries never modify the warehouse. Those that preview a job run it on a sandboxed copy; the CLI and
``salesloom.jobs`` run the same jobs against the actual warehouse. Queries that produce files write them to a new
``output`` directory or, by default, to scratch space that lasts for the lifetime of the application.
"""
