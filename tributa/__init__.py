"""tributa: electronic-invoicing back-office jobs on Spark.

The ledger of tax documents (vouchers), the issuers dimension, incoming
requests (submissions), the tax authority's answers (responses) and stored
files (artifacts) are DataFrames.  Every job is a lazy DataFrame plan:
work queues, intake validation and routing, daily receipt summaries, void
numbering, answer classification and ledger snapshots.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
