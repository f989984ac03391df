"""txnflow: bank-transfer processing on Spark.

Parses transfer messages and CSV drops into typed rows, archives them in a
JSON lake, counts transfers between accounts in hourly windows (batch and
streaming), validates fact batches before an idempotent warehouse load, and
computes exact money totals per account and per bank.  Every job is a
DataFrame transformation planned by Catalyst; I/O sits at the edges.
"""

__version__ = "0.1.0"
