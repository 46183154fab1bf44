"""Replace personal data with keyed surrogates of the same kind, script and format.

A surrogate is a keyed permutation of all values that share the original's layout.  The same
value therefore gets the same surrogate in every document, two values never share one, none
stands for itself, and no table of replacements is needed.

Names are replaced part by part, so "Anna Schmidt", "Frau Schmidt" and "Schmidt" stay linked.
A common name becomes another one of its script and gender.  Any other name becomes a made-up
one with vowels and consonants in the same places and the same ending.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.batches import with_computed
from shoplens.llm.names import ALPHABET_OF, GIVEN, LISTED, SPOKEN_ALPHABET_OF, ranges

_LETTER = f"[{ranges('Lu', 'Ll', 'Lt', 'Lm', 'Lo', 'Mn', 'Mc')}]"
_HAN = "\u3400-\u9fff"
_LINK = (r"(?:v[ao]n|de[rnlms]?|d[aiou]s?|du|l[ae]s?|ten|ter|te|zu[rm]?|a[fv]|y|e|bin|ibn|bint|al|el|بن|ابن|بنت|أبو|عبد)"
         r"[\x20\xa0]")
#: A capitalised name part; hyphens and apostrophes join its pieces, and an initial ends in a dot.
_PART = rf"(?:[dl]['’])?[{ranges('Lu', 'Lt')}](?:\.|(?:{_LETTER}|['’-](?={_LETTER}))*)"
#: A part in a script without capitals.
_PLAIN = rf"(?:[{_HAN}]{{1,4}}|(?![{_HAN}])[{ranges('Lo')}](?:{_LETTER}|['’-](?={_LETTER}))*)"
_TITLES = (r"Mrs?|Ms|Miss|Mx|Sir|Dr|Dra|Prof|Professor|Herrn?|Frau|Fräulein|Mme|Mlle|Madame|Monsieur|Sra?|Srta|Señora?|Señorita|"
           r"Doña|Don|[Гг]-н|[Гг]-жа|[Гг]осподин|[Гг]оспожа|[Κκ]ύριος|[Κκ]υρία|السيدة?|الدكتورة?")
_RUN = re.compile(rf"(?<![\w'’-]){_PART}(?:[\x20\xa0](?:{_LINK}){{0,3}}{_PART})+")
_PIECE = re.compile(rf"{_LETTER}+")
_LINKS = re.compile(_LINK)
#: Endings that mark the gender of a name.
_ENDING = re.compile(r"(?<=..)(?:ск(?:ая|ий)|[оеё]ва?|ина?|[sc]k[ai]|[oe]va?)$|(?<=.)[aeiouyаеиоуыэюяαεηιουω]$|$")

#: A match never starts inside a run of its characters, so long runs are read once.
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+")
_FINDER = re.compile(rf"""
    (?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
  | \b(?P<iban>[A-Z]{{2}}\d{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?)\b
  | (?<![\w.])(?P<number>\+?\(?\d(?:[\x20().-]{{0,2}}\d){{8,18}})(?!\w)
  | (?=[MSDPHFГгΚκا])(?<!\w)(?:{_TITLES})\b\.?[\x20\xa0](?:(?:{_TITLES})\b\.?[\x20\xa0])*
    (?P<name>(?:{_LINK}){{0,3}}(?:{_PART}(?:[\x20\xa0](?:{_LINK}){{0,3}}{_PART}){{0,4}}|{_PLAIN}(?:[\x20\xa0](?:{_LINK})?{_PLAIN})?))
""", re.VERBOSE)
#: Digits that are no phone, card or account number: dates, decimal fractions, and amounts in thousands.
_PLAIN_NUMBER = re.compile(r"""
    \d{4}([-./])\d{1,2}\1\d{1,2}(?!\d).* | \d{1,2}([-./])\d{1,2}\2\d{4}(?!\d).*
  | (?:0|[1-9]\d*)\.\d+
  | [1-9]\d?(?:[\x20.]\d{3}){2,} | [1-9]\d{0,2}(?:[\x20.]\d{3})+(?<=000)
""", re.VERBOSE | re.DOTALL)


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed one-to-one mapping of the numbers below ``size`` onto themselves, or its inverse."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def drawn(turn: int, side: int) -> int:
        digest = hashlib.blake2b(b"%d:%d:%d" % (turn, size, side), key=key, digest_size=64).digest()
        return int.from_bytes(digest, "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(6)) if back else range(6):
            left, right = (right ^ drawn(turn, left), left) if back else (right, left ^ drawn(turn, right))
        value = left << half | right
        if value < size:  # outside values are mapped on until they fall inside
            return value


def others(value: int, size: int, key: bytes) -> Iterator[int]:
    """All numbers below ``size`` in a keyed circle, from the one after ``value`` to itself."""
    at = permuted(value, size, key, back=True)
    for step in range(1, size + 1):
        yield permuted((at + step) % size, size, key)


def _valid_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def same_layout(text: str, key: bytes, check: Callable[[str], bool] = lambda _: True,
                alphabets: dict[str, str] = ALPHABET_OF) -> str:
    """Another text with the same kinds of characters, and the same outcome of ``check``."""
    places = [alphabets.get(c) for c in text]
    size, value = 1, 0
    for c, alphabet in zip(text, places):
        if alphabet:
            size, value = size * len(alphabet), value * len(alphabet) + alphabet.index(c)
    wanted = check(text)
    for other in others(value, size, key):
        made = []
        for c, alphabet in zip(reversed(text), reversed(places)):
            if alphabet:
                other, at = divmod(other, len(alphabet))
                c = alphabet[at]
            made.append(c)
        out = "".join(reversed(made))
        if check(out) == wanted:
            return out
    return text


def other_name(piece: str, key: bytes) -> str:
    """The replacement of one piece of a name, in its case; initials stay."""
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in unicodedata.normalize("NFC", piece))
    if len(low) == 1 and low != low.upper():
        return piece
    if names := LISTED.get(low):
        out = names[next(others(names.index(low), len(names), key))]
        return out.upper() if piece.isupper() else out.capitalize()
    end = _ENDING.search(low)[0]
    fits = lambda stem: stem + end not in LISTED and _ENDING.search(stem + end)[0] == end
    out = same_layout(low[:len(low) - len(end)], key, fits, SPOKEN_ALPHABET_OF) + end
    return out.upper() if piece.isupper() else "".join(
        o.upper() if c.isupper() else o for o, c in zip(out, unicodedata.normalize("NFC", piece)))


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity; card numbers keep a valid check digit."""
    if kind == "name":
        links = {m.start() for m in _LINKS.finditer(text) if m.start() == 0 or text[m.start() - 1] in " \xa0"}
        return _PIECE.sub(lambda m: m[0] if m.start() in links else other_name(m[0], key), text)
    if kind == "ip":
        value = next(others(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, key))
        return ".".join(map(str, value.to_bytes(4, "big")))
    if kind == "email":
        body, _, country = text.rpartition(".")
        return f"{same_layout(body, key)}.{country}"
    if kind == "iban":
        return text[:2] + same_layout(text[2:], key)
    return same_layout(text, key, _valid_card if kind == "number" else lambda _: True)


def _untitled(text: str) -> Iterator[tuple[int, int]]:
    """Where common given names begin a longer name."""
    for run in _RUN.finditer(text):
        for word in re.finditer(r"[^\x20\xa0]+", run[0]):
            if word.end() < len(run[0]) and word[0].split("-")[0].lower() in GIVEN:
                yield run.start() + word.start(), run.end()
                break


def find_personal_data(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every entity, in order; names count wherever a part of them stands."""
    mails = [m.span() for m in _EMAIL.finditer(text)] if "@" in text else []
    found = [(start, end, "email") for start, end in mails]
    for start, end in zip([0, *[end for _, end in mails]], [*[start for start, _ in mails], len(text)]):
        found += [(*m.span(m.lastgroup), m.lastgroup) for m in _FINDER.finditer(text, start, end)
                  if m.lastgroup != "number" or not _PLAIN_NUMBER.fullmatch(m["number"])]
    found.sort()

    def add(spans: Iterator[tuple[int, int]]) -> None:
        at, new = 0, []
        for start, end in spans:
            while at < len(found) and found[at][1] <= start:
                at += 1
            if at == len(found) or end <= found[at][0]:
                new.append((start, end, "name"))
        found.extend(new)
        found.sort()

    add(_untitled(text))
    pieces = {p for start, end, kind in found if kind == "name" for p in _PIECE.findall(text[start:end])
              if len(p) > 1 and (p != p.lower() or p == p.upper())}
    if pieces:
        known = "|".join(sorted(pieces | {p.upper() for p in pieces}, key=len, reverse=True))
        # Chinese and Japanese put no spaces around names
        add(m.span() for m in re.finditer(rf"(?:(?<!\w)|(?=[{_HAN}]))(?:{known})(?:(?=s?(?!\w))|(?<=[{_HAN}]))", text))
    return found


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates for all entities, and the number of those that changed."""
    out, at, n = [], 0, 0
    for start, end, kind in find_personal_data(text):
        new = surrogate(kind, text[start:end], key)
        out += [text[at:start], new]
        at, n = end, n + (new != text[start:end])
    return "".join([*out, text[at:]]), n


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``; adds ``n_entities`` (replaced if it exists).

    Keep ``key`` (1 to 64 bytes) secret, and use one key where mentions must stay linked.
    Null texts stay null and have no entities; all other rows and columns stay as they are.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, object]:
        done = [(None, 0) if t is None else replaced(t, key) for t in batch.column("text").to_pylist()]
        return {"text": pa.array([t for t, _ in done], pa.string()), "n_entities": pa.array([n for _, n in done], pa.int64())}

    return with_computed(docs, "text string, n_entities long", compute)


def replace_in_documents(spark: SparkSession, sf_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """All documents with surrogates for personal data."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key)
