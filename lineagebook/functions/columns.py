"""Column expressions shared by the operators. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineagebook import config

# Latin letters that are read as two, and those that are one letter but don't decompose into it.
_PAIRS = {"Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "Ĳ": "IJ", "ĳ": "ij", "ß": "ss", "ẞ": "SS", "Þ": "TH", "þ": "th"}
_SINGLE = {"Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d", "Ł": "L", "ł": "l", "Ħ": "H", "ħ": "h",
           "Ŧ": "T", "ŧ": "t", "ı": "i", "ſ": "s", "Ŋ": "N", "ŋ": "n"}


def _ascii_letters() -> dict[str, str]:
    """Every accented Latin letter and the ASCII letter it is read as, from its decomposition."""
    found = dict(_SINGLE)
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        base = unicodedata.normalize("NFD", chr(code))[0]
        if base != chr(code) and base.isascii():
            found[chr(code)] = base
    return found


_LETTERS = _ascii_letters()


def clean_name(c: Column) -> Column:
    """Snake-case a raw header: ASCII letters, split lower-to-upper case changes, lower-case,
    collapse every run of other characters to one ``_``, trim ``_``, prefix ``x`` before a
    leading digit. An empty or null header becomes ``x``. Repeats within one header row are
    numbered separately (see :func:`lineagebook.operators.schema.clean_names`)."""
    s = F.regexp_replace(F.coalesce(c, F.lit("")), r"\p{M}", "")
    s = F.translate(s, "".join(_LETTERS), "".join(_LETTERS.values()))
    for letter, pair in _PAIRS.items():
        s = F.replace(s, F.lit(letter), F.lit(pair))
    s = F.regexp_replace(s, "([a-z])([A-Z])", "$1_$2")
    s = F.lower(s)
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.when(s.rlike("^[0-9]"), F.concat(F.lit("x"), s)).otherwise(s)
    return F.when(s == "", F.lit("x")).otherwise(s)


def null_if_token(c: Column, tokens: tuple[str, ...] = ()) -> Column:
    """NULL for a missing or empty cell, or one that equals one of ``tokens`` exactly."""
    return F.when(~c.isin("", *tokens), c)


def whole_number(c: Column, dtype: str = "int") -> Column:
    """Cast cell text to a whole number; text that is not one becomes NULL."""
    return c.try_cast(dtype)


def release_date(c: Column) -> Column:
    """A workbook date cell as a date: a whole-day serial counted from 1899-12-30 (a fraction of a
    day is dropped), or ISO ``yyyy-mm-dd`` text with an optional time part; else NULL."""
    t = F.trim(c)
    serial = F.date_add(F.lit(config.SERIAL_DATE_EPOCH).cast("date"),
                        F.floor(t.try_cast("double")).try_cast("int"))
    iso = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    return (
        F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), serial)
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"), iso)
    )


def day_first_date(c: Column) -> Column:
    """Parse ``d-m-yyyy`` text (leading zeros optional); impossible dates, other formats,
    trailing text and blanks become NULL."""
    return F.when(c.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(c, "d-M-yyyy"))


def contains_any(c: Column, words: tuple[str, ...], case_insensitive: bool = True) -> Column:
    """True when the text contains any of ``words`` as a substring; NULL text gives False."""
    flags = "(?i)" if case_insensitive else ""
    pattern = flags + "(" + "|".join(_regex_escape(w) for w in words) + ")"
    return F.coalesce(c.rlike(pattern), F.lit(False))


def has_word(c: Column, word: str) -> Column:
    """True when the text has ``word`` as a whole word, case ignored; NULL text gives False."""
    return F.coalesce(c.rlike(r"(?i)\b" + _regex_escape(word) + r"\b"), F.lit(False))


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)


def month_label(d: Column) -> Column:
    """``inspections_up_to_<full lower-case month name>_<yyyy>`` for a date."""
    return F.concat(
        F.lit(config.RELEASE_LABEL_PREFIX),
        F.lower(F.date_format(d, "MMMM")),
        F.lit("_"),
        F.date_format(d, "yyyy"),
    )
