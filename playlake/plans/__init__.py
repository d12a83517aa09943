"""Transformations that build the star schema tables, and the jobs that write them."""
