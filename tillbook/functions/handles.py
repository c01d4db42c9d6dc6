"""Normalization and validation of the manually entered social media handles that identify customers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, ltrim, trim

from tillbook.functions.text import WORD_CHARACTERS, strip


def _strip_at_and_lowercase(trimmed_handle: Column) -> Column:
    return lower(ltrim(trimmed_handle, lit("@")))


def normalize_handle(raw_handle: Column | str) -> Column:
    """Trim whitespace, remove all leading ``@`` and lowercase. Characters are not validated."""
    return _strip_at_and_lowercase(strip(raw_handle))


def normalize_ascii_handle(raw_handle: Column | str) -> Column:
    """Normalize like :func:`normalize_handle`, but trim only ASCII spaces."""
    return _strip_at_and_lowercase(trim(raw_handle))


def is_valid_handle(handle: Column) -> Column:
    """Check that a normalized handle is one or more Unicode letters, numbers, ``_`` or ``.``."""
    return handle.rlike(rf"\A[{WORD_CHARACTERS}.]++\z")


def is_valid_ascii_handle(handle: Column) -> Column:
    """Check that a normalized handle is one or more of ``a-z``, ``0-9``, ``_`` or ``.``."""
    return handle.rlike(r"\A[a-z0-9_.]++\z")
