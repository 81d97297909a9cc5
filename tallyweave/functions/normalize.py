"""Normalize tokens to a canonical form."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lower,
    octet_length,
    regexp_extract,
    when,
)
from pyspark.sql.types import StringType

# Matches from the first non-punctuation character through the last.
_TRIMMED_TOKEN_PATTERN = r"(?s)\P{P}(?:.*\P{P})?"


def normalize_token(token: Column | str) -> Column:
    """Lowercase ``token``, normalize it to Unicode NFC, then strip leading and trailing punctuation.

    Spark has no Unicode normalization function, so the first two steps run in a Python Arrow UDF for non-ASCII
    tokens. Apply this to distinct tokens rather than to every occurrence.
    """
    token = col(token) if isinstance(token, str) else token
    nfc_token = arrow_udf(_lowercase_nfc, StringType())(
        when(octet_length(token) > length(token), token)
    )
    return regexp_extract(coalesce(nfc_token, lower(token)), _TRIMMED_TOKEN_PATTERN, 0)


def _lowercase_nfc(tokens: pa.Array) -> pa.Array:
    normalized = [
        unicodedata.normalize("NFC", token.lower())
        for token in tokens.drop_null().to_pylist()
    ]
    return pc.replace_with_mask(
        tokens, tokens.is_valid(), pa.array(normalized, tokens.type)
    )
