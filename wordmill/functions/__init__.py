"""Column expressions: tokenizers, normalization and line splitting."""

from wordmill.functions.text import (
    NON_WORD_PATTERN, TOKEN_PATTERN, WHITESPACE, normalize, normalized_tokens,
    token_count, whitespace_tokens,
)

__all__ = ["NON_WORD_PATTERN", "TOKEN_PATTERN", "WHITESPACE", "normalize",
           "normalized_tokens", "token_count", "whitespace_tokens"]
