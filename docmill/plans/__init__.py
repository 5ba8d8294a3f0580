"""Whole jobs composed from the operators, reading a corpus folder."""
