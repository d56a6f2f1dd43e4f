"""shelfwise: a Spark-native ratings analytics and recommendation engine.

Raw book, reader and rating drops land as Bronze tables, are cleaned and joined
into Silver, summarised into Gold tables and reports, and feed a matrix
factorisation recommender. Every job is a DataFrame plan, so Catalyst and the
cluster decide how it runs.
"""

__version__ = "0.1.0"
