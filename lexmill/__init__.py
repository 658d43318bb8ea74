"""Text analytics on Spark: word counts, tf-idf, sentiment, word graphs, matrices and topics.

Subpackages provide column expressions (``functions``), DataFrame transformations (``operators``),
readers and writers (``sources``), persisted indexes (``search``), incrementally maintained tables
(``streaming``), and end-to-end jobs built from them (``plans``).
"""

__version__ = "0.1.0"
