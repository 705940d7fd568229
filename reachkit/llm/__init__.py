"""Preparing text corpora for training language models: cleaning, de-duplication, packing and output."""
