"""Reusable DataFrame operators.

Each takes and returns lazy DataFrames and is written so that it keeps its
plan shape at scale: hot keys are pre-aggregated before any shuffle, windows
never run over a whole fact table in one partition, and only inputs with a
known size bound are broadcast.
"""
