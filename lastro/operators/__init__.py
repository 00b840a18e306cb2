"""Generic, entity-agnostic DataFrame operators."""
