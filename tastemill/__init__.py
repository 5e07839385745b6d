"""Context-aware product recommendations from order logs, built on PySpark.

Raw logs are consolidated by month, every order line gets an implicit rating from 1 to 5, and
factor models turn those ratings into top-10 lists: one per consumer overall, and one for each
weekday, time of day and organization in which the consumer has events.
"""

__version__ = "0.2.0"
