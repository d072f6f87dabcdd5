"""Operators that turn raw web text into training data: filter, deduplicate, mix, shard."""
