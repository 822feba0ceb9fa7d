"""Edit signatures: fingerprints of an edit's attributes, excluding its author."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, sha2

from editscreen.functions.keywords import keyword_text
from editscreen.functions.numbers import format_seconds


def signature_text() -> Column:
    """Build the signature string ``time_interval|keywords|title|edit_size``, such as ``5.0|fix auto bot|A|-20``.

    Null fields become empty strings and keep their delimiter. Jobs that only compare signatures can use this unhashed.
    """
    fields = [
        format_seconds("time_interval"),
        keyword_text(),
        "title",
        expr("string(edit_size)"),
    ]
    return concat_ws("|", *(coalesce(field, lit("")) for field in fields))


def edit_signature() -> Column:
    """Return the SHA-256 hex digest of the signature string, as used in published output."""
    return sha2(signature_text(), 256)
