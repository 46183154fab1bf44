"""Surrogates for personal data made up for these tests."""

from __future__ import annotations

import re
import time

from shoplens.llm.names import NAME_LISTS
from shoplens.llm.surrogates import _valid_card, permuted, replace_personal_data, replaced, same_layout

KEY = b"test"


def test_mapping_is_one_to_one():
    assert sorted(permuted(i, 1000, KEY) for i in range(1000)) == list(range(1000))
    assert len({same_layout(f"{a}-{b}", KEY) for a in range(10) for b in range(10)}) == 100


def test_entities_keep_their_format_and_identity():
    text = ("Write to Ann.Lee7@mail.example.org or Frau Müller, card 4111 1111 1111 1111, host 10.0.0.255, "
            "call +49 (30) 1234-5678. Ann.Lee7@mail.example.org again; year 2024, 3.14 and 12 items.")
    out, n = replaced(text, KEY)
    assert n == 6
    for gone in ("Ann.Lee7", "Müller", "4111 1111", "10.0.0.255", "1234-5678"):
        assert gone not in out
    assert out.endswith("again; year 2024, 3.14 and 12 items.") and "Frau " in out
    first, again = [w for w in out.split() if "@" in w]
    assert first == again and first.endswith(".org")
    assert _valid_card(out.split("card ")[1].split(",")[0])


def test_names_are_whole_and_stay_linked():
    # made-up people
    text = ("Anna Schmidt came. Dr Anna Maria Schmidt and Frau Müller-Lüdenscheidt met Mr O'Brien and Herr van der Kolkwitz. "
            "Frau Schmidt left; Schmidt called Kolkwitz.")
    out, n = replaced(text, KEY)
    assert n == 8
    pieces = lambda t: re.findall(r"\w+", t)  # one person's surrogate may be another one's name
    changed = {a for a, b in zip(pieces(text), pieces(out), strict=True) if a != b}
    assert changed == {"Anna", "Maria", "Schmidt", "Müller", "Lüdenscheidt", "Brien", "Kolkwitz"}
    given, family = out.split()[:2]
    assert f"Dr {given} " in out and f"Frau {family} left; {family} called" in out
    women = next(names for names in NAME_LISTS if "anna" in names)
    assert given.lower() in women
    assert replaced("The New York Times and Big Ben", KEY) == ("The New York Times and Big Ben", 0)


def test_every_script_is_replaced():
    # made-up people and numbers
    for text in ("Dr Παπαδόπουλος", "νίκος@mail.example.org", "Mr محمد علي", "Dr 王小明", "Dr 田中太郎", "٠١٢٣٤٥٦٧٨٩٠", "Ms Łśř"):
        out, n = replaced(text, KEY)
        assert out != text and n == 1
    assert all(same_layout(str(i), KEY) != str(i) for i in range(10))


def test_ordinary_numbers_stay():
    for text in ("2024-01-10 12:30:45", "10.01.2024 12:30", "3.141592653589793", "1 000 000 000", "250 000 000", "12.345.678.900"):
        assert replaced(f"on {text} it", KEY) == (f"on {text} it", 0)
    for text in ("+1 (743) 555-3824", "612 345 678", "030 1234567", "4785380592391139", "4111 1111 1111 1111"):  # made up
        assert replaced(f"on {text} it", KEY)[1] == 1


def test_names_from_many_places():
    for name in ("Priya Sharma", "Ming Chen", "Olga Petrova"):  # made up
        assert replaced(f"Then {name} spoke.", KEY)[1] == 1


def test_long_runs_take_time_in_proportion():
    start = time.perf_counter()
    for text in ("a" * 1_000_000, "a.b" * 300_000, "@a" * 300_000, "Ab" * 300_000, "12" * 300_000):
        replaced(text, KEY)
    assert time.perf_counter() - start < 30


def test_tables_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "a@b.org", "c"), (3, "a@b.org", "c")],
                                 "doc_id long, text string, n_entities string")
    assert sorted(r.n_entities for r in replace_personal_data(docs, KEY).collect()) == [0, 0, 1, 1]
    assert replace_personal_data(docs.limit(0), KEY).count() == 0
