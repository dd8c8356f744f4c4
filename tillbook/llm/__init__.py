"""Prepare text corpora for language model training: filter, deduplicate, pack and shard.

Operators read a `text` column, plus an integer `doc_id` if they compare documents. Operators that
add columns overwrite existing columns of the same name and preserve all others.
"""
