"""Spark ML models for next week's demand per shelf and the risk that a bag item is blocked at checkout."""
