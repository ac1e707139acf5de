"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of a free-text sex field that mean male / female once trimmed and case-folded.
MALE_SPELLINGS = ["m", "male", "男"]
FEMALE_SPELLINGS = ["f", "female", "女"]

# Chinese education names and their canonical English forms.
EDUCATION_TRANSLATIONS = {
    "本科": "bachelor",
    "硕士": "master",
    "高中": "high school",
    "大专": "junior college",
}


def normalize_phone(phone: Column | str) -> Column:
    """Digits only; a 13-digit number starting with country code 86 loses it.

    Returns the 11-digit number, or NULL when anything else remains.
    """
    digits = F.regexp_replace(F.col(phone) if isinstance(phone, str) else phone, r"[^0-9]", "")
    national = F.when((F.length(digits) == 13) & digits.startswith("86"), F.substring(digits, 3, 11)) \
        .otherwise(digits)
    return F.when(F.length(national) == 11, national)


def folded(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def sex_class(sex: Column | str) -> Column:
    """'M', 'F' or NULL from a free-text sex value."""
    s = folded(sex)
    return F.when(s.isin(MALE_SPELLINGS), F.lit("M")).when(s.isin(FEMALE_SPELLINGS), F.lit("F"))


def canonical_education(education: Column | str) -> Column:
    """Trimmed, lower-cased education with Chinese names translated; unknown -> NULL."""
    e = folded(education)
    mapped = e
    for zh, en in EDUCATION_TRANSLATIONS.items():
        mapped = F.when(e == zh, F.lit(en)).otherwise(mapped)
    return F.when(e.isin("unknown", ""), F.lit(None).cast("string")).otherwise(mapped)


def day_of_yyyymmdd(dt: Column | str) -> Column:
    """The calendar date of a strict ``yyyyMMdd`` text, else NULL (no exceptions).

    Casting a text with dashes takes a fraction of the time that a date pattern takes.
    """
    col = F.col(dt) if isinstance(dt, str) else dt
    dashed = F.concat(F.substring(col, 1, 4), F.lit("-"), F.substring(col, 5, 2), F.lit("-"), F.substring(col, 7, 2))
    return F.when((F.length(col) == 8) & col.rlike(r"^[0-9]{8}$"), dashed.try_cast("date"))


def yyyymmdd(day: Column | str) -> Column:
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, "yyyyMMdd")


def band_flag(c: Column | str, lo: int, hi: int) -> Column:
    """1 when ``lo <= c < hi`` (half-open), else 0; NULL counts as outside."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when((col >= lo) & (col < hi), F.lit(1)).otherwise(F.lit(0)).cast("int")


def label(c: Column | str, text: str) -> Column:
    """``text`` followed by the value; a NULL value is written as ``null``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(text), F.coalesce(col.cast("string"), F.lit("null")))


def text_map(*names: str) -> Column:
    """A map from column name to the column's value as text (NULL stays NULL)."""
    parts = []
    for n in names:
        parts += [F.lit(n), F.col(n).cast("string")]
    return F.create_map(*parts)


def space_tokens(value: Column | str) -> Column:
    """Tokens of a line split at single spaces, trailing empty tokens dropped.

    ``'a  b'`` -> ``['a', '', 'b']``, ``' a'`` -> ``['', 'a']``, ``''`` -> ``['']``,
    and a line of spaces only gives no tokens.  Tabs never split.
    """
    col = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(col)
    return F.when((col == "") | (trimmed != ""), F.split(trimmed, " ", -1)) \
        .otherwise(F.array().cast("array<string>"))


# Letters, combining marks and decimal digits form words; everything else separates them.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def microseconds(time: str) -> Column:
    """Microseconds since 1970 of a timestamp without zone; no time zone takes part."""
    return F.expr(f"unix_date(to_date({time})) * 86400000000L + (hour({time}) * 3600L + minute({time}) * 60L) * 1000000L "
                  f"+ cast(extract(SECOND FROM {time}) * 1000000 AS bigint)")
