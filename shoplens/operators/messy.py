"""Random, repeatable defects: damage a chosen share of values the way the shop's exports do.

Each value draws a number from a hash of the seed, its column and its row's key.  The same seed
therefore damages the same values in any row order, on any cluster; another seed picks others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.schemas import TABLE_KEYS

#: Share of values that each defect hits, as in the shop's exports.
RATES = {"no_at": 0.0133, "no_domain": 0.0067, "upper_padded": 0.1, "lower_padded": 0.05, "lower": 0.05,
         "no_customer": 0.05, "day_first": 0.08, "returned": 0.03}
#: Added to the ids of copied lines to give lines whose order does not exist.
ORPHAN_OFFSET = 1_000_000_000_000_000
EXPORT_DATE = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"
_DRAWS = 1_000_000


def _local_part(email: Column) -> Column:
    return F.when(F.contains(email, F.lit("@")), F.concat(F.substring_index(email, "@", 1), F.lit("@"))).otherwise(email)


def _day_first(date: Column) -> Column:
    parts = [F.substring(date, 9, 2), F.substring(date, 6, 2), F.substring(date, 1, 4)]
    return F.when(date.rlike(EXPORT_DATE), F.concat_ws("-", *parts)).otherwise(date)


def _padded(name: Column) -> Column:
    return F.concat(F.lit("  "), name, F.lit("   "))


#: Per table and column: each defect and what it makes of a value.
DEFECTS: dict[str, dict[str, dict[str, Callable[[Column], Column]]]] = {
    "customers": {"email": {"no_at": lambda c: F.replace(c, F.lit("@"), F.lit("")), "no_domain": _local_part}},
    "products": {"product_name": {"upper_padded": lambda c: _padded(F.upper(c)), "lower_padded": lambda c: _padded(F.lower(c)),
                                  "lower": F.lower}},
    "orders": {"customer_id": {"no_customer": lambda c: F.when(c.isNotNull(), F.lit(""))},
               "order_date": {"day_first": _day_first}},
    "order_items": {"quantity": {"returned": lambda c: -F.abs(c)}},
}


def with_defects(df: DataFrame, table: str, seed: int = 42, rates: Mapping[str, float] | None = None) -> DataFrame:
    """``df`` with damaged values, and ``defects``: the defect of each, with the value before and after.

    ``rates`` replaces some of :data:`RATES`.  A value gets one defect at most, and none that would
    leave it as it is; nulls stay.  Order dates are text, as exported.
    """
    rates = {**RATES, **(rates or {})}
    new, marks = {}, []
    for column, changes in DEFECTS[table].items():
        if sum(rates[name] for name in changes) > 1:
            raise ValueError(f"the rates of {column} add up to more than 1")
        value, messy, name_of = F.col(column), F.col(column), F.lit(None).cast("string")
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(column), F.col(TABLE_KEYS[table])), F.lit(_DRAWS))
        start = 0.0
        for name, change in changes.items():
            hit = (draw >= start * _DRAWS) & (draw < (start + rates[name]) * _DRAWS) & ~change(value).eqNullSafe(value)
            messy, name_of = F.when(hit, change(value)).otherwise(messy), F.when(hit, F.lit(name)).otherwise(name_of)
            start += rates[name]
        new[column] = messy.cast(df.schema[column].dataType)
        marks.append(F.struct(name_of.alias("defect"), value.cast("string").alias("clean_value"), messy.cast("string").alias("messy_value")))
    found = F.filter(F.array(*marks), lambda m: m["defect"].isNotNull())
    return df.withColumns({**new, "defects": found})


def damaged_values(messy: DataFrame, table: str) -> DataFrame:
    """``table_name, row_key, defect, clean_value, messy_value`` of every damaged value."""
    return messy.select(F.lit(table).alias("table_name"), F.col(TABLE_KEYS[table]).alias("row_key"),
                        F.explode("defects").alias("d")).select("table_name", "row_key", "d.*")


def orphan_lines(items: DataFrame, n: int = 8, seed: int = 42) -> DataFrame:
    """Copies of ``n`` lines chosen by the seed, with new ids, whose orders do not exist."""
    chosen = items.orderBy(F.xxhash64(F.lit(seed), "item_id"), "item_id").limit(n)
    return chosen.withColumns({c: F.col(c) + F.lit(ORPHAN_OFFSET) for c in ("item_id", "order_id")})
