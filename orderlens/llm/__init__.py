"""Preparing text corpora for training language models: filters, deduplication, mixing, tokens.

Import the operators from their modules; ``queries`` applies each one to a
folder of stored tables.
"""
