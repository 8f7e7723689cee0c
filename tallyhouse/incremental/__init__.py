"""Incremental table updates from numbered deliveries, without a full reload."""
