"""marketbars: monthly market price series on Spark.

Turns landed JSON price replies for any number of symbols into typed
open/high/low/close/volume snapshots, audits them, computes month-over-month
change, stores one repeatable snapshot per process date and reports each
symbol's latest values.  Every step is a DataFrame/SQL plan that Spark
partitions and shuffles; Python runs only the HTTP fetch.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
