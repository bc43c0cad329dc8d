"""Column expressions: tokenizers, message and line parsers, JSON paths."""

from rivulet.functions import records, text

__all__ = ["records", "text"]
