"""A multi-currency payments warehouse on PySpark.

Payments and exchange rates are loaded from a source system through staging and a keyed detail layer
into a daily mart. Quality checks, reports, streams and models are built on the same tables.
"""

__version__ = "0.1.0"
