"""Lastro: a Spark data platform for retail banking, from CSV batches to a star schema."""

__version__ = "0.2.0"
