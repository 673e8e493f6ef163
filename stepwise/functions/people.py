"""Column functions for person records: ages, names, emails and attributes.

Everything here is a Spark column expression evaluated in the JVM, except
name cleaning: Spark has no Unicode normalization or full case folding, so
``clean_text`` is a vectorized pandas UDF (Arrow batches, no per-row calls).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwise.functions.text import one_json_value, stripped
from pyspark.sql.types import StringType

# Ages outside this closed range are data errors (the feeds use -1 and 999).
MIN_VALID_AGE = 0
MAX_VALID_AGE = 130

# Placeholder address some feeds put in place of a missing email.
PLACEHOLDER_EMAIL = "noreply@corp.invalid"

# Typed fields of the JSON attribute text of a person record.
ATTR_FIELDS = {
    "source": "string",
    "consent": "boolean",
    "zip": "string",
    "country": "string",
    "score": "double",
}
ATTR_PATHS = {
    "source": "$.source",
    "consent": "$.consent",
    "zip": "$.address.zip",
    "country": "$.address.country",
    "score": "$.score",
}


def valid_age(age: Column) -> Column:
    """True for ages in the valid range, NULL for a NULL age."""
    return age.between(MIN_VALID_AGE, MAX_VALID_AGE)


@F.pandas_udf(StringType())
def clean_text(s: pd.Series) -> pd.Series:
    """NFC, white space runs collapsed to one space, trimmed, case-folded.

    An empty result is NULL.  Composed and decomposed accents, case and
    spacing never change the result, so it can be compared and grouped on.
    Folding can itself leave a decomposed sequence (``ß`` plus a combining
    accent folds to ``ss`` plus the accent), so the result is put in NFC once
    more.
    """
    out = (
        s.str.normalize("NFC")
        .str.replace(r"\s+", " ", regex=True)
        .str.strip()
        .str.casefold()
        .str.normalize("NFC")
    )
    return out.where(out.str.len() > 0, None)


def full_clean(first_clean: Column, last_clean: Column) -> Column:
    """Cleaned first and last name joined by a space; either alone if one is NULL."""
    both_null = first_clean.isNull() & last_clean.isNull()
    return F.when(~both_null, F.concat_ws(" ", first_clean, last_clean))


def email_domain(email: Column) -> Column:
    """Part after the last '@', trimmed and lower-cased; NULL without an '@'."""
    return F.when(
        F.instr(email, "@") > 0, F.lower(stripped(F.substring_index(email, "@", -1)))
    )


def email_usable(email: Column) -> Column:
    """Exactly one '@' with text on both sides, no white space, not the placeholder."""
    n_at = F.length(email) - F.length(F.regexp_replace(email, "@", ""))
    ok = (
        (n_at == 1)
        & (F.instr(email, "@") > 1)
        & (F.instr(email, "@") < F.length(email))
        & ~email.rlike(r"(?U)\s")
        & (F.lower(email) != F.lit(PLACEHOLDER_EMAIL))
    )
    return F.coalesce(ok, F.lit(False))


def normalized_email(email: Column) -> Column:
    """Email trimmed and lower-cased, for counting and linking."""
    return F.lower(stripped(email))


def parsed_attrs(attrs: Column) -> list[Column]:
    """Typed attribute fields plus ``bad_json`` from the attribute JSON text.

    Text that is not valid JSON gives NULL fields and ``bad_json`` true; a
    NULL text gives NULL fields and ``bad_json`` false.  A missing key is NULL.
    """
    v = one_json_value(attrs)
    cols = [
        F.try_variant_get(v, ATTR_PATHS[name], typ).alias(name)
        for name, typ in ATTR_FIELDS.items()
    ]
    bad = (attrs.isNotNull() & v.isNull()).alias("bad_json")
    return cols + [bad]


def age_band(age: Column) -> Column:
    """'missing', 'invalid', 'child' (0-17), 'young' (18-29), 'middle' (30-59) or 'senior'."""
    return (
        F.when(age.isNull(), "missing")
        .when((age < MIN_VALID_AGE) | (age > MAX_VALID_AGE), "invalid")
        .when(age < 18, "child")
        .when(age < 30, "young")
        .when(age < 60, "middle")
        .otherwise("senior")
    )
