"""The shop's simple email validity rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def email_is_valid(email: Column | str) -> Column:
    """True when the text has a non-empty local part and a dotted, non-empty domain.

    The text is split at the first '@'; no trimming or case change happens, and
    NULL is invalid.
    """
    c = F.col(email) if isinstance(email, str) else email
    local = F.substring_index(c, "@", 1)
    at = F.instr(c, "@")
    domain = F.substr(c, at + F.lit(1))
    valid = (at > 0) & (F.length(local) > 0) & (F.length(domain) > 0) & (F.instr(domain, ".") > 0)
    return F.coalesce(valid, F.lit(False))
