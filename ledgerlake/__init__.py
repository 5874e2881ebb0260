"""ledgerlake: a Spark-native lakehouse for bank transactions.

Raw transaction messages land in a bronze table, composable data-quality
rules clean them, new rows are promoted incrementally into a
calendar-enriched silver table, and ledger, fraud and quality reports are
computed from those tables.  Everything is expressed with the DataFrame,
SQL and Structured Streaming APIs so that Catalyst plans the work.
"""

__version__ = "0.1.0"
