"""Readers: landed line tables, the small-file corpus and binary key/value files."""
