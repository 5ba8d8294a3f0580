"""Readers: the bucket listing, decoder outputs, raw files and edited JSONL."""
