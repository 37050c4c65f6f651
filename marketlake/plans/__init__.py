"""Jobs that compose operators and write the results to the mirror and the lake.

Every job takes the current time as `as_of`, is safe to rerun after an interruption, and returns a
DataFrame that reports what it did.
"""
