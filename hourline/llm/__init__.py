"""Training data preparation for language models. Nothing else in hourline depends on this package.

All operators process the full text, regardless of length. Those that return the input rows pass
all other columns through, regardless of name; the rest ignore columns they do not need. Each
operator's docstring describes how it handles nulls, ties, duplicate rows and empty input.
"""
