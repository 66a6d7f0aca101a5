"""ledgerbook: bank-ledger analytics on Spark.

Loads general-ledger extracts into typed, keyed detail tables and computes
daily account turnover, the monthly Form 101 trial balance, posting
statistics, data-quality controls and audit records, in batch or from file
streams.
"""

__version__ = "0.1.0"
