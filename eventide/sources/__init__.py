"""Reading recorded broker feeds and live topics."""

from eventide.sources.feeds import FEED_TABLES, read_table, read_topic

__all__ = ["FEED_TABLES", "read_table", "read_topic"]
