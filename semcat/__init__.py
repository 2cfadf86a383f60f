"""semcat: a Spark-native semantic layer and data catalog.

The package turns a set of source tables into a governed semantic model
(dimensions, facts, metrics, keys and joins), answers "these metrics by those
dimensions" without double counting, and runs the catalog's table jobs:
discovery, business domains, descriptions, entitlements, access requests,
version lifecycle and usage analytics, in batch or with Structured Streaming.

Every job is a function from DataFrames to DataFrames; nothing is collected to
the driver except bounded metadata such as the definition of the one view
being queried.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
