"""Operators over DataFrames: attribution, numbering, sessions and orders, checks, profiles, models."""
