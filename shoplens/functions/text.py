"""Text repairs as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
#: carriage return, space, next line, no-break space, ogham space mark, the
#: spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
#: space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

#: The same characters as a plain set, for Spark's character-set trim.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    return F.trim(_col(text), F.lit(WHITE_SPACE_CHARS))


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(text)
    return c.isNull() | (strip_space(c) == F.lit(""))


def title_case_runs(text: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Digits, apostrophes, hyphens and other non-letters end a run and are kept
    as they are, so ``men's 4k x-ray`` becomes ``Men'S 4K X-Ray``.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"\A\p{L}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(_col(text).isNotNull(), F.array_join(cased, ""))


def clean_product_name(name: Column | str) -> Column:
    """Trim Unicode white space, then title-case each run of letters."""
    return title_case_runs(strip_space(name))
