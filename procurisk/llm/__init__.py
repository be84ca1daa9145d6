"""Operators for preparing training text at corpus scale.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to the standard corpus tables.
"""
