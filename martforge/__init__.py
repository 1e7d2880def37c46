"""martforge: incremental dimensional modelling on Spark.

Builds and maintains a retail star schema from dated batches of delimited
feed files: cleaning and typing, type 1 and type 2 slowly changing
dimensions with stable surrogate keys, a calendar, an idempotent fact load,
integrity checks, audits and reports.  Every step is a DataFrame
transformation so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
