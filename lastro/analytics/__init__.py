"""Analyses and models on top of the Silver and Gold layers."""
