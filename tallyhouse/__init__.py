"""A Spark sales warehouse that loads CRM and ERP extracts into a star schema for analytics."""

__version__ = "0.1.0"
