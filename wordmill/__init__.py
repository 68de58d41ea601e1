"""wordmill: word counts and vocabularies over large text collections, on Spark.

Text arrives as landed files or as a line feed. wordmill tokenizes and normalizes it,
counts words, keeps keyed word tables up to date through overwrite, insert-if-absent
and additive merges, maintains running counts with Structured Streaming, and exports
results as partitioned, sorted text. Everything is expressed with built-in DataFrame
operations so that Catalyst plans the shuffles and Tungsten runs the expressions.
"""

__version__ = "0.1.0"
