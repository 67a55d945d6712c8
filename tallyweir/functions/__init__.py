"""Column expressions for codecs, tokenization, partition routing and time arithmetic.

All use only Spark's built-in functions and return the same result regardless of the session's
time zone and ANSI mode.
"""
