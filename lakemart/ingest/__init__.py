"""Incremental loads of the order database, the campaign files and the weather feed."""
