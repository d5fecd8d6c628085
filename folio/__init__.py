"""folio: booking and payment data quality, reconciliation and fraud-risk analytics on Spark.

The package turns raw hotel bookings, payment snapshots and a payment status feed into
clean typed tables, one analytical view and a set of revenue, audit and fraud reports.
Every operator is a function from DataFrames to a DataFrame built from Spark's built-in
functions, so Catalyst can prune, push down and fuse the whole plan.
"""

__version__ = "0.1.0"
