"""Personal data replaced by surrogates of the same kind and format.

Detected entities are mapped by keyed permutations over all values of their own format: a phone
number becomes another phone number, a name another one of the same script, length and gender
ending. A permutation gives different entities different surrogates and an entity the same one
in every document, without a table of what has been seen, and none keeps its value.
`find_collisions` checks that over a corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Forms of address before a name, by the gender that they carry.
MALE_TITLES = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Signor", "Господин", "Κύριος", "السيد", "מר"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mademoiselle", "Señora", "Señorita", "Signora", "Госпожа", "Κυρία", "السيدة", "גברת"]
OTHER_TITLES = ["Mx", "Dr", "Doctor", "Prof", "Professor", "Sir", "Madam", "Доктор", "Профессор", "Δρ", "الدكتور", "الدكتورة", "ד״ר", "פרופ׳"]
TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES, key=len, reverse=True))
# In a text all in capitals, a name ends before these.
NO_NAMES = set("A AN AND ARE AS AT BUT BY CAN DID FOR FROM HAD HAS HAVE HE HER HIS IN IS IT NOT OF ON OR SAID SAYS SHE THAT THE TO WAS WHO WILL WITH".split())
# Letters that replace each other: vowels and consonants of each script. Scripts that are not
# listed have the alphabets of `letters_like`.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
           "אבגדהוזחטיכלמנסעפצקרשת", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"]
# Chinese characters and Korean syllables, whose names have no ending that tells the gender.
SYLLABLES = [(0x4E00, 0x9FFF), (0xAC00, 0xD7A3)]
# Vowel signs and accents that follow a letter and belong to its word.
MARKS = "\u0300-\u036F\u0591-\u05C7\u064B-\u065F\u0900-\u0903\u093A-\u094F\u0E31\u0E34-\u0E3A\u0E47-\u0E4E"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
NAME = rf"[^\W\d_](?:[^\W\d_]|[{MARKS}])+"

PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24}(?![\w-])",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?[ \t]*[:=][ \t]*[\"']?)(?P<value>[^\s\"']{8,})",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)",
    "card": r"(?<![\w.+-])[3-6]\d{3}(?:[ -]?\d){9,12}(?![\w-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?![\w-])|(?<![\w+])\+\d{1,3}(?:[ .()/-]{1,2}\d{2,5}){2,5}(?!\w)",
    "name": rf"\b(?:(?i:{TITLES})(?!\w)\.? )+(?P<name>{NAME}(?: {NAME})?)",
}
# Every entity holds one of these, a name's in small letters; most texts hold none and are not
# searched further.
MAY_HOLD = {"email": "@", "secret": r"AKIA|[:=]", "name": rf"\b(?:{TITLES.lower()})[. ]"}
FOUND = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
HINTS = {kind: re.compile(MAY_HOLD.get(kind, r"\d{2}")) for kind in PATTERNS}


@lru_cache(maxsize=10_000)
def letters_like(letter: str) -> str | None:
    """The alphabet of a small letter, or of one without case: its entry in LETTERS, else all such
    letters near it in Unicode that no entry has. None for other characters."""

    def plain(c: str) -> bool:
        return c.isalpha() and len(c.upper()) == 1 and c.upper().lower() == c

    known = next((a for a in LETTERS if letter in a), None)
    if known or not plain(letter):
        return known
    code = ord(letter)
    first, last = next(((a, b) for a, b in SYLLABLES if a <= code <= b), (code & ~127, code | 127))
    return "".join(c for c in map(chr, range(first, last + 1)) if plain(c) and not any(c in a for a in LETTERS))


def is_name(word: str) -> bool:
    """Whether a word after a form of address can be a name: it starts with a capital or with a
    letter of a script without them."""
    return word[0] == word[0].upper() and not re.fullmatch(TITLES, word, re.IGNORECASE)


class Permutation:
    """A keyed permutation of the numbers below any size that moves each of them."""

    ROUNDS = 6

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, half: int, round_: int, tweak: bytes, bits: int) -> int:
        size = -(-bits // 8)
        data = round_.to_bytes(1, "big") + half.to_bytes(size, "big") + tweak
        return int.from_bytes(blake2b(data, key=self.key, digest_size=min(64, size + 8)).digest(), "big") & (1 << bits) - 1

    def _walk(self, value: int, size: int, tweak: bytes, rounds: list[int], back: bool) -> int:
        bits = max(1, -(-(size - 1).bit_length() // 2))
        while True:  # numbers past the size are mapped again until one falls below it
            left, right = value >> bits, value & (1 << bits) - 1
            for r in rounds:
                if back:
                    left, right = right ^ self._mix(left, r, tweak, bits), left
                else:
                    left, right = right, left ^ self._mix(right, r, tweak, bits)
            value = left << bits | right
            if value < size:
                return value

    def __call__(self, value: int, size: int, tweak: bytes) -> int:
        """One step along a single keyed cycle through all numbers below `size`."""
        if size < 2:
            return value
        rounds = list(range(self.ROUNDS))
        place = self._walk(value, size, tweak, rounds, back=False)
        return self._walk((place + 1) % size, size, tweak, rounds[::-1], back=True)


def luhn_digit(digits: str) -> str:
    """The check digit of a card number without its last digit."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Surrogates:
    """Finds entities and gives each its surrogate under one key."""

    def __init__(self, key: str):
        self.permute = Permutation(blake2b(key.encode("utf-8")).digest())

    def spell(self, text: str, alphabets: list[str | None], tweak: str) -> str:
        """The text with the characters that have an alphabet moved within it, as one number."""
        value, size = 0, 1
        for c, alphabet in zip(text, alphabets):
            if alphabet:
                value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        # Texts of one format share a permutation; what stays as it is belongs to the format.
        form = "".join(a or f"={c}" for c, a in zip(text, alphabets))
        value = self.permute(value, size, f"{tweak} {form}".encode())
        out = []
        for c, alphabet in zip(reversed(text), reversed(alphabets)):
            if alphabet:
                value, at = divmod(value, len(alphabet))
                c = alphabet[at]
            out.append(c)
        return "".join(reversed(out))

    @staticmethod
    def characters(text: str) -> list[str | None]:
        """The alphabet of each letter and digit: hexadecimal if all are, else its own class."""
        if re.fullmatch(r"[0-9a-f]{8,}", text):
            return ["0123456789abcdef"] * len(text)
        classes = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
        return [next((a for a in classes if c in a), None) for c in text]

    def word(self, name: str) -> str:
        """A name of the same script, length and case; its last letter, which tells the gender in
        many languages, stays."""
        plain = name.lower()
        if len(plain) != len(name):
            return name
        alphabets = [letters_like(c) for c in plain]
        if len(plain) > 2 and not any(a <= ord(plain[-1]) <= b for a, b in SYLLABLES):
            alphabets[-1] = None
        moved = self.spell(plain, alphabets, "name")
        return "".join(m.upper() if c.isupper() else m for m, c in zip(moved, name))

    def digits(self, text: str, kind: str) -> str:
        """Other digits in the same places. Punctuation doesn't matter for which digits they are."""
        number = re.sub(r"\D", "", text)
        alphabets: list[str | None] = ["0123456789"] * len(number)
        if kind == "phone":
            if text.startswith("+"):  # the country stays
                country = len(re.match(r"\+(\d*)", text)[1]) if len(number) != 11 else 1
            else:
                country = 0
            if len(number) - country == 10 and number[country + 3:country + 6] == "555":
                alphabets[country + 3:country + 6] = [None] * 3  # never in use for real people
            head, rest = number[:country], number[country:]
            first = ["23456789" if rest[:1] in "23456789" and rest else None]
            moved = head + self.spell(rest, first + alphabets[country + 1:], kind)
        elif kind == "card":
            # The distance from the right check digit stays, so valid numbers stay valid.
            off = int(number[-1]) - int(luhn_digit(number[:-1]))
            moved = self.spell(number[:-1], [None, *alphabets[1:-1]], f"card {off % 10}")
            moved += str((int(luhn_digit(moved)) + off) % 10)
        else:
            moved = self.spell(number, alphabets, kind)
        return self._refill(text, moved)

    @staticmethod
    def _refill(text: str, digits: str) -> str:
        left = iter(digits)
        return re.sub(r"\d", lambda _: next(left), text)

    def of(self, kind: str, entity: str) -> str:
        """The surrogate of an entity."""
        if kind == "name":
            return re.sub(NAME, lambda m: self.word(m[0]), entity)
        if kind == "email":
            local, _, domain = entity.lower().rpartition("@")
            local = self.spell(local, self.characters(local), "email")
            if not re.search(r"(^|\.)example\.(com|net|org)$", domain):
                domain = self.spell(domain, self.characters(domain), "domain") + ".example"
            return f"{local}@{domain}"
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, entity.split("."))), "big")
            return ".".join(map(str, self.permute(value, 1 << 32, b"ip").to_bytes(4, "big")))
        if kind in ("phone", "card", "ssn"):
            return self.digits(entity, kind)
        keep = 4 if kind == "iban" or entity.startswith("AKIA") else 0
        return self.spell(entity, [None] * keep + self.characters(entity)[keep:], kind)

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """(start, stop, kind) of the entities in order; of overlapping ones the kind that is
        named first in PATTERNS counts. A name found beside a form of address counts wherever it
        stands in the text."""
        spans: list[tuple[int, int, str]] = []
        taken = bytearray(len(text))

        def add(start: int, stop: int, kind: str) -> None:
            if not any(taken[start:stop]):
                taken[start:stop] = b"\1" * (stop - start)
                spans.append((start, stop, kind))

        for kind, pattern in FOUND.items():
            if not HINTS[kind].search(text.lower() if kind == "name" else text):
                continue
            names = set()
            for m in pattern.finditer(text):
                group = "name" if kind == "name" else "value" if kind == "secret" and m["value"] else 0
                if kind == "name":
                    found = takewhile(lambda w: w not in NO_NAMES, m["name"].split(" "))
                    names.update(filter(is_name, found))
                else:
                    add(*m.span(group), kind)
            if names:
                # Chinese has no spaces between words, so a name can stand amid other characters.
                anywhere = {w for w in names if "\u4E00" <= w[0] <= "\u9FFF"}
                parts = ["|".join(map(re.escape, sorted(some, key=lambda w: (-len(w), w)))) for some in (anywhere, names - anywhere)]
                whole = rf"(?<!\w)(?:{parts[1]})(?![\w{MARKS}])"
                for m in re.finditer("|".join(([parts[0]] if anywhere else []) + ([whole] if parts[1] else [])), text):
                    add(*m.span(), kind)
        return sorted(spans)

    def replace(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and (kind, entity, surrogate) of each place."""
        parts, entities, last = [], [], 0
        for start, stop, kind in self.find(text):
            entity = text[start:stop]
            surrogate = self.of(kind, entity)
            parts += [text[last:start], surrogate]
            entities.append((kind, entity, surrogate))
            last = stop
        return "".join([*parts, text[last:]]) if entities else text, entities


def with_surrogates(text: Column, key: str) -> Column:
    """struct(text, entities): the text with surrogates and array of struct(kind, entity,
    surrogate). A null text stays null and has no entities."""

    @F.pandas_udf("text string, entities array<struct<kind:string,entity:string,surrogate:string>>")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for texts in batches:
            rows = [(None, []) if t is None else surrogates.replace(t) for t in texts]
            yield pd.DataFrame({
                "text": [r[0] for r in rows],
                "entities": [[dict(zip(("kind", "entity", "surrogate"), e)) for e in r[1]] for r in rows]})

    return replaced(text)


def find_collisions(entities: DataFrame) -> DataFrame:
    """Surrogates that stand for several entities of one kind, and entities with several
    surrogates: kind, value and n. `entities` holds kind, entity and surrogate; entities that
    differ in case or punctuation alone are one. An empty result shows that the surrogates keep
    people apart and references together."""
    plain = F.lower(F.regexp_replace("entity", r"[ ()/-]", ""))
    moved = F.lower(F.regexp_replace("surrogate", r"[ ()/-]", ""))
    pairs = entities.select("kind", plain.alias("entity"), moved.alias("surrogate")).distinct()
    counts = [pairs.groupBy("kind", F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")) for c in ("entity", "surrogate")]
    return counts[0].unionByName(counts[1]).where("n > 1")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in its text column; all other columns and rows stay as they are."""
    return docs.withColumn(text_col, with_surrogates(F.col(text_col), key)["text"])
