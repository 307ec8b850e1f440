"""Tokenisers and attention masks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    coalesce,
    concat,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    split,
    transform,
)

from modelyard.functions.numeric import as_column

# Tokens that mark the start and end of an answer.
START_TOKEN = "sos"
END_TOKEN = "eos"

# Reserved ids and their string representations.
PADDING_ID, PADDING_TOKEN = 0, ""
UNKNOWN_ID, UNKNOWN_TOKEN = 1, "[UNK]"

# Event names are split on spaces, tabs, line feeds and all ASCII punctuation except the apostrophe.
EVENT_SEPARATORS = r"[ \t\n\p{Punct}&&[^']]+"


def _lower(text: Column | str) -> Column:
    return lower(coalesce(as_column(text), lit("")))


def event_tokens(text: Column | str) -> Column:
    """Split event names into lowercase tokens; ``add_cart`` gives two. Null gives an empty array."""
    return array_remove(split(_lower(text), EVENT_SEPARATORS), "")


def word_tokens(text: Column | str) -> Column:
    """Split a sentence into lowercase words, removing ASCII punctuation. Null gives an empty array."""
    return array_remove(
        split(regexp_replace(_lower(text), r"\p{Punct}", ""), r"\s+"), ""
    )


def add_boundary_tokens(answer: Column | str) -> Column:
    """Wrap an answer in the start and end tokens."""
    return concat(lit(f"{START_TOKEN} "), answer, lit(f" {END_TOKEN}"))


def padding_mask(token_count: Column, length: int) -> Column:
    """Build the mask for a sequence padded to ``length``: 0 for tokens, 1 for padding."""
    valid_length = least(token_count, lit(length))
    return concat(
        array_repeat(lit(0), valid_length), array_repeat(lit(1), length - valid_length)
    )


def masked_suffix_lengths(token_count: Column, length: int) -> Column:
    """Build the decoder mask in compact form: the number of masked trailing positions for each position.

    Position ``i`` attends to position ``j`` unless ``j > i`` or ``j`` is padding.
    """
    valid_length = least(token_count, lit(length))
    future_counts = F.slice(sequence(lit(length - 1), lit(0)), 1, valid_length)
    return concat(
        future_counts, array_repeat(length - valid_length, length - valid_length)
    )


def look_ahead_mask(token_count: Column, length: int) -> Column:
    """Build the full ``length`` by ``length`` decoder mask, with 1 at every masked position."""
    suffix_lengths = masked_suffix_lengths(token_count, length)
    return transform(
        suffix_lengths, lambda num_masked: padding_mask(length - num_masked, length)
    )
