"""cumulus: Spark jobs for cumulative time series reported by location.

Daily case, recovery, death and test counts arrive as wide tables (one column
per day) and as a sparse national testing feed.  The package reshapes them to
long form, reconciles them with a location dimension, fills reporting gaps,
derives lags, presumed recoveries and active cases, checks data quality and
publishes a fact table, a latest-day snapshot and dashboard measures.

Every job is a composition of DataFrame operations, so Catalyst plans it and
the work scales with the cluster.
"""

__version__ = "0.1.0"
