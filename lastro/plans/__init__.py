"""The transformations that define each layer, and the batch jobs that write it."""
