"""Features for edit comment keywords that suggest automated editing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Keywords in output order, and the fallback token for comments that match none.
KEYWORDS = ("revert", "undo", "fix", "auto", "bot", "updated", "added")
GENERIC_EDIT = "generic_edit"

TOKENS = (*KEYWORDS, GENERIC_EDIT)


def flag_column_name(token: str) -> str:
    """Return a token's feature column name, prefixed so the ``bot`` keyword cannot collide with the ``bot`` label."""
    return f"kw_{token}"


def keyword_bits(comment_col: str = "comment") -> Column:
    """Return a bitmask with bit i set if the comment contains ``KEYWORDS[i]``, ignoring case.

    Matching is by substring, so "both prefixes" matches ``fix`` and ``bot``. Features and signatures need only
    the bitmask, so jobs can drop the comment column before a shuffle.
    """
    comment_sql = f"lower(coalesce(`{comment_col}`, ''))"
    return expr(
        " | ".join(
            f"(int(contains({comment_sql}, '{keyword}')) << {bit})"
            for bit, keyword in enumerate(KEYWORDS)
        )
    )


def keyword_text(bitmask_col: str = "keyword_bits") -> Column:
    """The keywords behind those bits, joined by spaces; ``generic_edit`` if there are none."""
    keywords_sql = ", ".join(
        f"if((`{bitmask_col}` & {1 << bit}) > 0, '{keyword}', NULL)"
        for bit, keyword in enumerate(KEYWORDS)
    )
    return expr(
        f"if(`{bitmask_col}` = 0, '{GENERIC_EDIT}', concat_ws(' ', {keywords_sql}))"
    )


def keyword_flags(bitmask_col: str = "keyword_bits") -> dict[str, Column]:
    """Decode a bitmask into one 0/1 indicator column per token, keyed by feature name."""
    flags = {
        flag_column_name(keyword): expr(f"(`{bitmask_col}` >> {bit}) & 1")
        for bit, keyword in enumerate(KEYWORDS)
    }
    return {**flags, flag_column_name(GENERIC_EDIT): expr(f"int(`{bitmask_col}` = 0)")}
