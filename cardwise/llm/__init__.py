"""Operators that prepare text corpora for training language models, written as Spark jobs."""
