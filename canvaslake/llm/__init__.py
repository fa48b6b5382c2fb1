"""Operators that prepare text corpora for training language models."""

from canvaslake.operators import filters

__all__ = ["filters"]
