"""Text helpers shared by reports: word splitting and content keys."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of Unicode letters, marks or decimal digits.
NON_WORD = r"[^\p{L}\p{M}\p{Nd}]+"


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` as an array; NULL text gives NULL."""
    return F.filter(F.split(F.lower(text), NON_WORD), lambda w: w != "")


# Characters that composition leaves as they are, whatever stands beside them.
_COMPOSED = r"^[\x{0}-\x{2FF}\x{1E00}-\x{1EFF}\x{2010}-\x{2027}\x{20AB}-\x{20AC}]*$"


def _compose(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def composed(text: Column) -> Column:
    """``text`` with letters and their accents joined (Unicode NFC); only texts that may need it leave the JVM."""
    plain = text.rlike(_COMPOSED)
    return F.when(plain, text).otherwise(F.arrow_udf(_compose, "string")(F.when(~plain, text)))


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8 with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))
