"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not import this package. ``plans`` applies each operator to a data directory.
Intermediate results are materialized in the shared working directory, so losing an executor reruns
only its own tasks. All randomness is derived by hashing the data with a seed, so retries are deterministic.
"""
