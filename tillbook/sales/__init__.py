"""The sales model: the wide table, its three marts and the order views used by downstream jobs."""
