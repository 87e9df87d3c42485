"""listing_lake: a Spark-native property-listing lake.

Turns captured search-result and detail pages of a property-listing site into a
deduplicated raw (Bronze) listing table, repairs missing room counts from
detail pages, types and quality-filters the table into Silver, and publishes
the layers to any filesystem Spark can write to. Everything is expressed as
DataFrame and Structured Streaming operations.
"""

__all__ = ["profile", "schemas", "session"]
