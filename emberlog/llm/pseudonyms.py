"""Format-preserving pseudonyms for personal data: keyed permutations within each value's format."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, datetime
from hashlib import blake2b
from math import isqrt, prod
from string import ascii_letters, digits, hexdigits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlog.llm.words import text_slices

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

PATTERNS = re.compile(r"""
    (?P<secret>(?i:(?:token|secret|password|passwd|api[_-]?key)["']?\s*[:=]\s*["']?)(?P<value>[A-Za-z0-9+/_-]{16,}))
  | (?P<email>(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<date>(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d-]|\.\d))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d))
  | (?P<phone>(?<!\d)(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|(?:\(\d{3}\)\ |\d{3}-)\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?!\d|\.\d))
  | (?P<abroad>(?<![\d+])\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,8}\)?){1,5}(?!\d))
  | (?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))
""", re.VERBOSE)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False,
            valid: Callable[[int], bool] = lambda v: True) -> int:
    """Map ``value`` to another number below ``size`` by a keyed Feistel network, or back.

    The network permutes a rectangle just larger than ``size``. Results outside the size, or that aren't ``valid``, are
    mapped again until one fits, which keeps the map one-to-one among valid values.
    """
    a = isqrt(size - 1) + 1
    b = -(-size // a)

    def mask(step: int, half: int) -> int:
        data = f"{kind}:{size}:{step}:{half}".encode()
        return int.from_bytes(blake2b(data, key=key, digest_size=32).digest(), "big")

    while True:
        left, right = divmod(value, b)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if step % 2:
                right = (right + sign * mask(step, left)) % b
            else:
                left = (left + sign * mask(step, right)) % a
        value = left * b + right
        if value < size and valid(value):
            return value


def _permute_characters(text: str, key: bytes, kind: str, back: bool, base16: bool = False) -> str:
    """Permute letters among letters and digits among digits; case and all other characters stay."""
    def radix(c: str) -> int:
        return 16 if base16 and c in hexdigits else 10 if c in digits else 26 if c in ascii_letters else 1

    sizes, number = [radix(c) for c in text], 0
    for c, size in zip(text, sizes):
        if size > 1:
            number = number * size + (int(c, 16) if size == 16 else int(c) if size == 10 else ord(c.lower()) - 97)
    number, out = permute(number, prod(sizes), key, kind, back), []
    for c, size in zip(reversed(text), reversed(sizes)):
        if size > 1:
            number, k = divmod(number, size)
            new = f"{k:x}" if size < 26 else chr(97 + k)
            c = new.upper() if c.isupper() or size == 16 and text.isupper() else new
        out.append(c)
    return "".join(reversed(out))


def _refill(text: str, new: str) -> str:
    """Put the digits ``new`` in place of those of ``text``, keeping its separators."""
    rest = iter(new)
    return "".join(next(rest) if c in digits else c for c in text)


def _luhn(number: str) -> int:
    return sum(int(c) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for i, c in enumerate(reversed(number))) % 10


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _card(text: str, key: bytes, back: bool) -> str | None:
    """Short numbers can stand beside a card number. If all of them together fail the check digit, the last ones are left out."""
    for end in reversed([m.end() for m in re.finditer(r"\d+", text)]):
        number = re.sub(r"\D", "", text[:end])
        if len(number) >= 13 and not _luhn(number) and number.strip("0"):
            body = f"{permute(int(number[:-1]), 10 ** (len(number) - 1), key, 'card', back, bool):0{len(number) - 1}d}"
            return _refill(text[:end], body + str(-_luhn(body + "0") % 10))
    return None


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_rest(plain) != 1:
        return None
    body = _permute_characters(plain[4:], key, "iban", back)
    new = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    number = re.sub(r"\D", "", text)[-10:]
    real = lambda v: v // 10**9 > 1 and v // 10**6 % 10 > 1  # area and exchange codes begin with 2 to 9
    same = real(int(number))
    new = permute(int(number), 10**10, key, "phone", back, lambda v: real(v) == same)
    return ("+1" if text[0] == "+" else "") + _refill(text[2:] if text[0] == "+" else text, f"{new:010d}")


def _abroad(text: str, key: bytes, back: bool) -> str | None:
    """Numbers of 8 to 15 digits keep their country code: the digits up to the first separator, or two if there is none."""
    number, first = re.sub(r"\D", "", text), re.match(r"\d+", text[1:])[0]
    if not 8 <= len(number) <= 15:
        return None
    code = number[:len(first) if len(first) <= 3 else 2]
    rest = number[len(code):]
    low = 10 ** (len(rest) - 1)
    new = permute(int(rest), 10 * low, key, "abroad" + code, back, lambda v: (v < low) == (rest[0] == "0"))
    return _refill(text, f"{code}{new:0{len(rest)}d}")


def _ssn(text: str, key: bytes, back: bool) -> str | None:
    real = lambda v: 0 < v // 10**6 < 900 and v // 10**6 != 666 and v // 10**4 % 100 > 0 and v % 10**4 > 0
    number = int(text.replace("-", ""))
    return _refill(text, f"{permute(number, 10**9, key, 'ssn', back, real):09d}") if real(number) else None


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    new = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Dates keep their order of parts: year first, day first, or month first where the second part can only be a day.

    Days after the twelfth stay after it, so that a pseudonym is read in the same order as the original.
    """
    order = "%Y-%m-%d" if text[4] == "-" else f"%m{text[2]}%d{text[5]}%Y" if int(text[3:5]) > 12 else f"%d{text[2]}%m{text[5]}%Y"
    try:
        day = datetime.strptime(text, order).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    late = lambda v: date.fromordinal(FIRST_DAY + v).day > 12
    same = late(day - FIRST_DAY)
    new = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back, lambda v: late(v) == same)
    return date.fromordinal(FIRST_DAY + new).strftime(order)


def _email(text: str, key: bytes, back: bool) -> str | None:
    name, dot, ending = text.rpartition(".")
    return _permute_characters(name, key, "email", back) + dot + ending


RULES = {"card": _card, "iban": _iban, "phone": _phone, "abroad": _abroad, "ssn": _ssn, "ip": _ip, "date": _date, "email": _email}


def _rule(kind: str, value: str, key: bytes, back: bool) -> str | None:
    if kind == "secret":
        return _permute_characters(value, key, kind, back, all(c in hexdigits for c in value))
    return RULES[kind](value, key, back)


def replace_values(text: str, key: bytes, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms in place of valid values, and the kind, start and length of each in the new text."""
    if not re.search(r"\d", text) and "@" not in text and "=" not in text and ":" not in text:
        return text, []
    out, spans, at, length, search = [], [], 0, 0, 0
    while m := PATTERNS.search(text, search):
        kind, start, value = ("secret", m.start("value"), m["value"]) if m["secret"] else (m.lastgroup, m.start(), m[m.lastgroup])
        new = _rule(kind, value, key, back)
        if new is None:
            # A number in what was found may begin a value of its own, so the search goes on behind the first one.
            search = start + re.match(r"\W*\w+", value).end()
            continue
        out += [text[at:start], new]
        length += start - at
        spans.append((kind, length, len(new)))
        # A card number can be just the beginning of what was found.
        length, at = length + len(new), start + (len(new) if kind == "card" else len(value))
        search = at
    return "".join([*out, text[at:]]), spans


def restore_values(text: str, spans: list[tuple[str, int, int]], key: bytes) -> str:
    """Undo ``replace_values`` with the places that it returned."""
    out, at = [], 0
    for kind, start, n in spans:
        out += [text[at:start], _rule(kind, text[start:start + n], key, True)]
        at = start + n
    return "".join([*out, text[at:]])


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", into: str = "pseudonyms", back: bool = False) -> DataFrame:
    """Each row of ``docs`` with its text pseudonymised and an array ``into`` of the places (kind, start, length).

    Card numbers, IBANs, phone and social security numbers, IP addresses, dates from 1900 to 2099, e-mail addresses
    and secrets are found by pattern and checked (check digits, ranges, calendar). Each is replaced by another valid
    value of the same format, by a permutation that depends on ``key``: equal values stay equal across documents,
    whatever their separators. Numbers that fail their check stay. Null texts stay null, and invalid bytes in texts become
    U+FFFD. A column named ``into`` is replaced. ``back`` restores the originals with the same key, from the places in ``into``,
    which is left out of the result.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    rest = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != into]).withColumn(text_col, F.make_valid_utf8(F.col(f"`{text_col}`").cast("string")))
    at = rest.columns.index(text_col)
    fields = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def run(batches):
        for batch in text_slices(batches, text_col):
            texts, places = [], []
            for text in batch.column(at).to_pylist():
                new, spans = (None, []) if text is None else replace_values(text, key)
                texts.append(new)
                places.append([{"kind": k, "start": s, "length": n} for k, s, n in spans])
            columns = [*batch.columns, pa.array(places, fields)]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, into])

    def restore(batches):
        for batch in text_slices(batches, text_col):
            columns = batch.columns[:-1]
            spans = [[tuple(s.values()) for s in found or []] for found in batch.column(len(columns)).to_pylist()]
            texts = [text and restore_values(text, found, key) for text, found in zip(columns[at].to_pylist(), spans)]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    if back:
        return docs.select(*[F.col(f"`{c}`") for c in rest.columns], F.col(f"`{into}`")).mapInArrow(restore, rest.schema)
    return rest.mapInArrow(run, rest.withColumn(
        into, F.lit(None).cast("array<struct<kind: string, start: int, length: int>>")).schema)
