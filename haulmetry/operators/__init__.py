"""Reusable DataFrame transformations. They are independent of storage paths and chain with ``DataFrame.transform``."""
