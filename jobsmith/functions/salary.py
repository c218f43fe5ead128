"""Reading salary texts with their currency, decimals, grouped thousands and one-sided offers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsmith.functions.text import composed

#: Words before an amount that make it the most, or the least, that is paid.
UP_TO, FROM = "tới", "trên"

_AMOUNT = r"[0-9]+(?:[.,][0-9]+)*"
# Whole thousands in groups of three, then perhaps a decimal part of another length.
_WHOLE_AND_PART = r"^([0-9]+(?:[.,][0-9]{3})*)(?:[.,]([0-9]+))?$"


def amount(text: Column) -> Column:
    """The number that a text such as ``1.000`` or ``7,5`` writes; null where its marks make no sense."""
    whole = F.regexp_replace(F.regexp_extract(text, _WHOLE_AND_PART, 1), "[.,]", "")
    return F.concat_ws(".", whole, F.regexp_extract(text, _WHOLE_AND_PART, 2)).try_cast("double")


def salary_terms(salary: Column) -> Column:
    """``struct<currency, low, high>`` of a salary text.

    Amounts in ``VND`` are in millions.  Two amounts are the bounds, a single one
    is both, unless a word before it says that it is only one of them.  Texts that
    name no currency, or two, give nothing; more than two amounts, or one that
    can't be read, give no bounds.
    """
    text = F.lower(composed(salary))
    dong, dollars = text.contains("triệu"), text.contains("usd") | text.contains("$")
    currency = F.when(dong & ~dollars, "VND").when(dollars & ~dong, "USD")
    amounts = F.transform(F.regexp_extract_all(text, F.lit(_AMOUNT), F.lit(0)), amount)
    readable = currency.isNotNull() & F.forall(amounts, lambda a: a.isNotNull())
    before = F.regexp_extract(text, r"^([^0-9]*)", 1)
    one, two = readable & (F.size(amounts) == 1), readable & (F.size(amounts) == 2)
    at_most, at_least = before.contains(UP_TO), before.contains(FROM)
    low = F.when(two, F.array_min(amounts)).when(one & ~at_most, F.get(amounts, 0))
    high = F.when(two, F.array_max(amounts)).when(one & (at_most | ~at_least), F.get(amounts, 0))
    return F.struct(currency.alias("currency"), low.alias("low"), high.alias("high"))
