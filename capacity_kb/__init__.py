"""Capacity analytics and retrieval over weekly inbound volumes, on Spark.

Weekly site volumes and capacities become forecast facts (utilization,
status, week-over-week change), the facts become a text knowledge base,
the knowledge base becomes a vector index kept in sync from its change
feed, and question tables are answered by filtered top-k retrieval and
retrieval-augmented prompting. Every step is a DataFrame -> DataFrame
function so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
