"""Common names by script and gender, and the letters of every script, for made-up names."""

from __future__ import annotations

import unicodedata
from bisect import bisect
from collections import defaultdict

#: Each list holds names that may stand for each other: female, male, either, then family names.
NAME_LISTS = tuple(tuple(text.split()) for text in (
    """anna maria emma sophie laura julia lisa sarah lena marie clara hannah mary patricia jennifer linda elizabeth
    barbara susan jessica karen nancy margaret sandra ashley emily donna michelle carol amanda melissa deborah
    stephanie rebecca sharon cynthia kathleen amy angela shirley brenda pamela nicole samantha katherine christine
    helen rachel carolyn janet catherine heather diane olivia petra sabine monika ursula claudia katharina ingrid
    isabelle nathalie sylvie céline camille chloé juliette hélène françoise valérie carmen lucía pilar elena isabel
    rosa marta cristina beatriz inés josé­fina sofía""".replace("­", ""),
    """james john robert michael william david richard joseph thomas charles christopher daniel matthew anthony mark
    donald steven paul andrew joshua kenneth kevin brian george edward ronald timothy jason jeffrey ryan jacob gary
    nicholas eric jonathan stephen larry justin scott brandon benjamin samuel gregory patrick peter hans klaus jürgen
    stefan wolfgang andreas markus matthias lukas felix jonas tobias sebastian pierre françois michel philippe
    nicolas antoine julien rené josé juan carlos miguel antonio francisco javier manuel pedro pablo diego luis
    fernando""",
    """priya ananya deepika lakshmi sunita kavita mei xiu ying olga tatiana svetlana irina natalia yuki sakura haruka
    fatima aisha zainab leila agnieszka katarzyna małgorzata ngozi amina""",
    """rahul amit raj vijay arjun sanjay ming wei jian hiroshi takeshi kenji sergei dmitri vladimir igor mikhail ivan
    ahmed mohammed ali omar hassan yusuf krzysztof tomasz piotr emeka kwame""",
    "alex robin kim sascha taylor jordan morgan casey dominique claude jamie",
    "анна мария елена ольга наталья татьяна ирина светлана екатерина юлия людмила галина софия дарья",
    "александр сергей владимир дмитрий алексей андрей иван николай михаил павел игорь олег юрий виктор",
    "μαρία ελένη κατερίνα βασιλική σοφία αγγελική γεωργία δήμητρα", "γιώργος δημήτρης νίκος κώστας γιάννης παναγιώτης χρήστος πέτρος",
    "فاطمة عائشة مريم زينب خديجة ليلى سارة نور", "محمد أحمد علي حسن حسين عمر خالد يوسف إبراهيم محمود",
    """smith johnson williams brown jones garcia miller davis rodriguez martinez hernandez lopez wilson anderson moore
    jackson martin lee thompson white harris clark lewis robinson walker hall allen wright hill green adams baker
    nelson carter mitchell roberts turner phillips campbell parker evans edwards collins müller schmidt schneider
    fischer weber meyer wagner becker schulz hoffmann koch bauer richter klein wolf schröder neumann schwarz zimmermann
    braun krüger hartmann lange krause lehmann bernard dubois durand moreau laurent simon lefebvre leroy roux fournier
    girard bonnet dupont lambert garcía fernández gonzález rodríguez lópez martínez sánchez pérez gómez ruiz díaz
    moreno álvarez romero navarro torres domínguez vázquez ramos""",
))
LISTED = {name: names for names in NAME_LISTS for name in names}
GIVEN = {name for names in NAME_LISTS[:-1] for name in names}

_VOWELS = set("aeiouyøæœıаеиоуыэюяєαεηιουω")
#: Where alphabets begin that share a block of 128 characters with others.
_BORDERS = (0x80, 0x100, 0x180, 0x370, 0x3CF, 0x410, 0x450, 0x460, 0x3041, 0x30A0)
_HAN = set("王李张刘陈杨赵黄周吴徐孙胡朱高林何郭马罗伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平刚桂英华建文小红田中山本村松井木佐藤鈴渡辺加美子太郎一")

_CATEGORIES = [unicodedata.category(chr(code)) for code in range(0x32400)]


def _is_vowel(c: str) -> bool:
    return unicodedata.normalize("NFD", c)[0].lower() in _VOWELS


def _alphabets() -> tuple[dict[str, str], dict[str, str]]:
    """The alphabet of every letter and digit, then the same with vowels and consonants apart."""
    groups: dict[object, list[str]] = defaultdict(list)
    for code, kind in enumerate(_CATEGORIES):
        c = chr(code)
        if kind == "Nd":
            groups["digits", code - unicodedata.digit(c)].append(c)
        elif kind[0] in "LN":
            groups["common" if c in _HAN else (kind, len(c.upper()), c.upper() == c.lower(), bisect(_BORDERS, code), code >> 7)].append(c)

    def table(parts: list[list[str]]) -> dict[str, str]:
        alone = [p[0] for p in parts if len(p) == 1]  # letters without company form one alphabet
        return {c: a for a in map("".join, [*(p for p in parts if len(p) > 1), alone]) for c in a}

    halves: list[list[str]] = []
    for group in groups.values():
        if ord(group[0]) < 0x500:
            halves += [h for v in (False, True) if (h := [c for c in group if _is_vowel(c) == v])]
        else:
            halves.append(group)
    return table(list(groups.values())), table(halves)


ALPHABET_OF, SPOKEN_ALPHABET_OF = _alphabets()


def ranges(*kinds: str) -> str:
    """The inside of a character class with all characters of these Unicode categories."""
    codes = [code for code, kind in enumerate(_CATEGORIES) if kind in kinds]
    first = [code for before, code in zip([-2, *codes], codes) if code != before + 1]
    last = [code for code, after in zip(codes, [*codes[1:], -2]) if after != code + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(first, last))
