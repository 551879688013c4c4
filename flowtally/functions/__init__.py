"""Column expressions: JSON and CSV codecs, tokenizing, time labels and the 32-bit fold.

All are built from Spark's own functions, so they run inside whole-stage code
generation on the executors.
"""
