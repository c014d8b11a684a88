"""Column-level building blocks: line parsers, report formatters and ordering keys."""
from pairpath.functions.parsing import edge_line, rating_line

__all__ = ["edge_line", "rating_line"]
