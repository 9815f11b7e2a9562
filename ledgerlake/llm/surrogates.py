"""Personal data and secrets replaced by surrogates.

Every detected value is replaced by one of the same kind and form: digits stay digits, letters
keep their script, case and kind (vowel or consonant), cards and bank accounts keep valid check digits and
first names their gender. The replacement is a keyed permutation of all values of the same form. It
therefore needs no table of what was replaced, gives the same person or number the same
surrogate in every document, and never gives two values the same one.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import limit_batches

#: Letters and digits that replace each other. Other letters replace those of their script.
CLASSES = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöùúûü",
    "ąęěőűůý",
    "çćčďđğłñńňřśšťźżž",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
)
HEX = ("0123456789abcdef",)
#: First names that stand for each other, by gender.
FEMALE_NAMES = (
    "anna carmen charlotte claire elena emily emma hannah isabel julia laura lena lucia marie "
    "maria olivia sarah sofia sophie susan"
).split()
MALE_NAMES = (
    "alexander antoine carlos daniel david felix hans james john juan lucas luis martin michael "
    "paul peter pierre robert thomas william"
).split()

#: Titles before a name.
_TITLES = (
    r"Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señora|Señor|Sra|Sr|Pan|Pani"
    r"|Dr|Dra|Prof|Professor|Doctor|Doktor"
)
#: Phrases with which people give their name.
_INTRODUCTIONS = (
    r"my name is|mein name ist|ich heiße|me llamo|mi nombre es|je m['’]appelle|mon nom est"
    r"|nazywam się|我叫"
)
#: Small words inside a name; they stay.
_PARTICLES = r"da|de|del|den|der|di|du|la|le|van|von|y|zu"
_CAPITAL = r"[^\W\d_a-zß-öø-ÿąćčďđęěğłńňőřśšťůűźżžα-ωάέήίόύώа-яё]"
_PART = rf"(?!(?:{_TITLES})\b){_CAPITAL}[^\W\d_]*(?:['’-][^\W\d_]+)*"
_MORE = rf"(?: (?:(?:{_PARTICLES}) ){{0,3}}{_PART})"
_LISTED = "|".join(x.capitalize() for x in (*FEMALE_NAMES, *MALE_NAMES))
_KINDS = {
    "secret": r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']?\s*[=:]\s*["']?(?P<value>[^\s"',;]{8,})""",
    "key": r"\b(?i:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|[0-9a-f]{32,})\b",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": (
        r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
        r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\w-])"
    ),
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "name": (
        rf"(?:\b(?:{_TITLES})\.? (?:(?:{_TITLES})\.? ){{0,3}}|(?i:{_INTRODUCTIONS}) ?)(?P<name>{_PART}{_MORE}{{0,2}})"
        rf"|\b(?P<listed>(?:{_LISTED}){_MORE}{{1,2}})"
    ),
}
#: The groups of a pattern that hold the value, if it is not the whole match.
_VALUES = {"secret": ("value",), "name": ("name", "listed")}
_ANY = re.compile(
    "|".join(f"(?P<is_{kind}>{pattern})" for kind, pattern in _KINDS.items())
)
_WORD = re.compile(r"[^\W\d_]+(?:['’-][^\W\d_]+)*")
#: No entity is without one of these.
_HINT = re.compile(rf"[0-9@=:]|\b(?:{_TITLES}|{_LISTED})\b|(?i:{_INTRODUCTIONS})")
#: Characters of a value that are permuted together.
_BLOCK = 64


@lru_cache(maxsize=1 << 16)
def replacements(char: str, classes: tuple[str, ...] = CLASSES) -> str:
    """The characters that may replace a lower-case letter or a digit; none for others."""
    for row in classes:
        if char in row:
            return row
    if classes is not CLASSES or not char.isalpha():
        return ""

    def kind(c: str) -> tuple[str, str]:
        return unicodedata.name(c, "").split(" ")[0], unicodedata.category(c)

    block = next((x for x in ((0x4E00, 0xA000), (0xAC00, 0xD7A4)) if x[0] <= ord(char) < x[1]), None)
    start = ord(char) & ~127
    return "".join(
        c
        for c in map(chr, range(*(block or (start, start + 128))))
        if kind(c) == kind(char) and c.upper().lower() == c and not any(c in row for row in CLASSES)
    )


def _halves(value: int, left: int, right: int, key: bytes, label: str, turns: range) -> int:
    """Add keyed steps to each half of a number in turn (a Feistel network); with the turns in
    reverse, take them away again."""
    a, b = divmod(value, right)
    sign = turns.step
    for turn in turns:
        half = a if turn % 2 else b
        digest = hashlib.blake2b(f"{label}|{turn}|{half}".encode(), key=key, digest_size=16)
        step = sign * int.from_bytes(digest.digest(), "big")
        if turn % 2:
            b = (b + step) % right
        else:
            a = (a + step) % left
    return a * right + b


def permute(value: int, left: int, right: int, key: bytes, label: str) -> int:
    """The number after ``value`` in a keyed order of all numbers below ``left * right``, in
    which the first follows the last. No number follows itself unless it is the only one."""
    place = _halves(value, left, right, key, label, range(8))
    return _halves((place + 1) % (left * right), left, right, key, label, range(7, -1, -1))


def scramble(text: str, key: bytes, label: str, classes: tuple[str, ...] = CLASSES) -> str:
    """Replace the characters by others of their classes; those without a class stay. Case is
    kept but makes no difference otherwise, so that a value in capitals has the same surrogate
    in capitals. Long values are permuted block by block, each depending on those before it."""
    lowered = [c.lower() if len(c.lower()) == 1 else c for c in text]
    places = [(i, row) for i, c in enumerate(lowered) if c in (row := replacements(c, classes)) and row]
    out, before = list(text), hashlib.blake2b(key=key, digest_size=16)
    for first in range(0, len(places), _BLOCK):
        block = places[first : first + _BLOCK]
        number, sizes = 0, [1, 1]
        for k, (i, row) in enumerate(block):
            number = number * len(row) + row.index(lowered[i])
            sizes[k >= len(block) // 2] *= len(row)
        # what stays is part of the form; values of one form are permuted among themselves
        form = f"{label}|{len(places)}" + (before.hexdigest() if first else "")
        number = permute(number, sizes[0], sizes[1], key, form)
        before.update("".join(lowered[i] for i, _ in block).encode())
        for i, row in reversed(block):
            number, at = divmod(number, len(row))
            out[i] = row[at].upper() if text[i] != lowered[i] else row[at]
    return "".join(out)


def has_check_digit(number: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0


def _again_until(change: Callable[[str], str], value: str, same: Callable[[str], bool]) -> str:
    """Repeat a permutation until ``same`` holds as it does for ``value``: a permutation of the
    values that agree in it."""
    out = change(value)
    while same(out) != same(value):
        out = change(out)
    return out


def _only_digits(text: str, change: Callable[[str], str]) -> str:
    """Change a number regardless of how it is grouped."""
    digits = iter(change("".join(c for c in text if c.isdigit())))
    return "".join(next(digits) if c.isdigit() else c for c in text)


@lru_cache
def _secret_order(pool: tuple[str, ...], key: bytes) -> dict[str, str]:
    """The name after each name in a keyed order."""
    order = sorted(pool, key=lambda x: hashlib.blake2b(x.encode(), key=key).digest())
    return dict(zip(order, [*order[1:], order[0]], strict=True))


def _is_listed(name: str) -> bool:
    return name.lower() in FEMALE_NAMES or name.lower() in MALE_NAMES


def _name_part(name: str, key: bytes) -> str:
    """The surrogate of a first or last name, the same wherever it stands. Names of the lists
    replace each other, also as last names; others never become one of them."""
    for pool in (FEMALE_NAMES, MALE_NAMES):
        if name.lower() in pool:
            other = _secret_order(tuple(pool), key)[name.lower()]
            return other.upper() if name.isupper() else other.capitalize()
    return _again_until(lambda x: scramble(x, key, "name"), name, _is_listed)


def _check_number(account: str) -> int:
    """The check digits of a bank account, given its country and number."""
    digits = "".join(str(int(c, 36)) for c in account[2:] + account[:2] if c.isalnum())
    return 98 - int(digits + "00") % 97


def _bank_account(value: str, key: bytes) -> str:
    """An account of the same country. Valid check digits stay valid, and wrong ones wrong."""
    country, digits, number = value[:2], int(value[2:4]), value[4:]
    other = scramble(number, key, f"iban{country}")
    error = digits - _check_number(country + number)
    return f"{country}{(_check_number(country + other) - 2 + error) % 97 + 2:02d}{other}"


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement of one detected value."""
    if kind in ("secret", "key"):
        is_hex = lambda x: re.fullmatch("[0-9a-fA-F]+", x) is not None
        if is_hex(value):
            other = scramble(value, key, "hex", HEX)
            # a letter in a digit's place has no case of its own
            return other.upper() if value.isupper() else other
        return _again_until(lambda x: scramble(x, key, "secret"), value, is_hex)
    if kind == "email":
        whole, dot, top = value.rpartition(".")
        return scramble(whole, key, "email") + dot + top
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        return ".".join(map(str, permute(number, 1 << 16, 1 << 16, key, "ip").to_bytes(4, "big")))
    if kind == "name":
        return " ".join(x if x[0].islower() else _name_part(x, key) for x in value.split(" "))
    if kind == "iban":
        return _bank_account(value, key)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)", value)
        kept = country[0] if country else ""
        return kept + _only_digits(value[len(kept) :], lambda x: scramble(x, key, "phone"))
    if kind == "card":
        change = lambda x: _again_until(lambda y: scramble(y, key, "card"), x, has_check_digit)
        return _only_digits(value, change)
    return _only_digits(value, lambda x: scramble(x, key, kind))


def _detected(text: str) -> Iterator[tuple[str, int, int]]:
    for found in _ANY.finditer(text):
        kind = next(k for k in _KINDS if found[f"is_{k}"] is not None)
        part = next((x for x in _VALUES.get(kind, ()) if found[x] is not None), f"is_{kind}")
        yield kind, found.start(part), found.end(part)


def _names_again(text: str, found: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Where parts of the names in ``found`` recur between the values found, as they were
    written or in capitals, also with the s of a genitive or plural."""
    known = {x for kind, start, end in found if kind == "name" for x in text[start:end].split(" ")}
    known = {x for x in known if not x[0].islower()}
    known |= {form for x in known for form in (x.upper(), x.capitalize())}
    if not known:
        return
    ends = [0, *(end for _, _, end in found)]
    starts = [*(start for _, start, _ in found), len(text)]
    for first, last in zip(ends, starts, strict=True):
        names: list[tuple[int, int]] = []
        for word in _WORD.finditer(text, first, last):
            name = word[0] if word[0] in known else word[0][:-1] if word[0][-1] in "sS" else ""
            if name not in known:
                continue
            start, end = word.start(), word.start() + len(name)
            if names and text[names[-1][1] : start] == " ":
                start = names.pop()[0]
            names.append((start, end))
        yield from (("name", *x) for x in names)


def entities(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every detected value, from left to right. A name is detected
    after a title or an introduction, or by a listed first name before another name, and then
    wherever a part of it stands in the text."""
    if not _HINT.search(text):
        return
    found = list(_detected(text))
    yield from sorted([*found, *_names_again(text, found)], key=lambda x: x[1])


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a list ``entities`` of what was replaced.

    Each entry of ``entities`` has the kind, the start and the surrogate in the new text, and
    ``entity``, a keyed fingerprint that is equal for equal values and does not reveal them.
    A null text stays null; it and a text without private data have an empty list. An existing
    column ``entities`` is replaced. The same key gives the same surrogates in every run;
    whoever has it can reverse them, so it must be kept secret.
    """
    limit_batches(docs.sparkSession)
    secret = hashlib.sha256(key.encode()).digest()
    kind = "struct<text: string, entities: array<struct<kind: string, start: int, surrogate: string, entity: string>>>"

    @F.arrow_udf(kind)
    def clean(texts: pa.Array) -> pa.Array:
        new, found = [], []
        for text in texts.to_pylist():
            parts, listed, at, length = [], [], 0, 0
            for kind, start, end in entities(text or ""):
                value = text[start:end]
                other = surrogate(kind, value, secret)
                digest = hashlib.blake2b(f"{kind}|{value.lower()}".encode(), key=secret, digest_size=8)
                length += start - at
                listed.append(
                    {"kind": kind, "start": length, "surrogate": other, "entity": digest.hexdigest()}
                )
                parts += [text[at:start], other]
                length, at = length + len(other), end
            new.append("".join([*parts, text[at:]]) if parts else text)
            found.append(listed)
        fields = [("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string()), ("entity", pa.string())]
        return pa.StructArray.from_arrays(
            [pa.array(new, pa.string()), pa.array(found, pa.list_(pa.struct(fields)))], ["text", "entities"]
        )

    return (
        docs.withColumn("__clean", clean("text"))
        .withColumns({"text": F.col("__clean.text"), "entities": F.col("__clean.entities")})
        .drop("__clean")
    )


def surrogate_collisions(cleaned: DataFrame) -> DataFrame:
    """Surrogates in the output of ``replace_private_data`` that stand for several values; a
    check over the whole table that finds none. Columns: kind, surrogate, entities."""
    return (
        cleaned.select(F.explode("entities").alias("x"))
        .groupBy("x.kind", F.lower("x.surrogate").alias("surrogate"))
        .agg(F.count_distinct("x.entity").alias("entities"))
        .where("entities > 1")
    )
