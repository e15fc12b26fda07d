"""Whole jobs over a folder of landed tables, and the steps they are built from."""
