"""Prepare text corpora for training language models. README.md in this folder describes each operator."""
