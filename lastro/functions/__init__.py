"""Spark SQL expression builders.

Every function takes and returns SQL strings. Validating six tables involves hundreds of
conditions, and a string needs one Py4J call where a tree of ``Column`` objects needs thousands.
"""
