"""Replace personal data by pseudonyms of the same format.

A value is split in two halves, and in each round one half is shifted by a keyed hash of the
other (a Feistel network). This permutes all values of a format: digits stay digits, a card
number keeps a right check digit, a date stays a date, and no two values share a pseudonym.
With one key, equal values have equal pseudonyms in every document, so records stay linked.

Everything is built from column expressions; only texts that can hold such data are searched.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_corpus

ROUNDS = 8  # even, so that the halves end in their own places
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}+)++"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])"
PHONE = r"(?<![0-9])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
#: All groups of digits beside each other that may hold card numbers, up to other personal data.
CARDS = (
    r"(?<![0-9A-Za-z])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])"
    rf"(?:[ -](?!{EMAIL}|{ADDRESS}|{SOCIAL}|{DATE})[0-9]++(?![A-Za-z]))*+"
)
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
SECRET_NAME = r"(?i:password|token|secret|api_key)[\"']? ?[=:] ?[\"']?"
SECRET = rf"{SECRET_NAME}(?!{EMAIL})[A-Za-z0-9](?:[_.~+/=-]*+[A-Za-z0-9]){{7,}}+"
PERSONAL = "|".join((SECRET, EMAIL, ADDRESS, PHONE, SOCIAL, DATE, CARDS, ACCESS_KEY))
MAY_HOLD = r"[0-9@]|AKIA|(?i:password|token|secret|api_key)"
#: Pieces of 8 to 128 signs that a longer value is cut into.
PIECE = r".{8,128}(?!.{1,7}$)"
#: The days of 196 years, which are 147 times 487.
FIRST_DAY, DAY_PARTS = "1901-01-01", (147, 487)


def _hash(key: str, step: Column, half: Column, size: int = 256) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), size)


def _number(hexadecimal: Column, start: Column | int, digits: int) -> Column:
    return F.conv(F.substring(hexadecimal, start, digits), 16, 10).cast("long")


def _rounds(first: Column, second: Column, shift) -> Column:
    """``shift(first, second, step)`` and swap, ``ROUNDS`` times."""
    steps = F.sequence(F.lit(1), F.lit(ROUNDS))
    start = F.struct(first.alias("a"), second.alias("b"))
    return F.aggregate(
        steps, start, lambda x, step: F.struct(x["b"].alias("a"), shift(x["a"], x["b"], step).alias("b"))
    )


def permuted_text(value: Column, key: str) -> Column:
    """ASCII digits and letters moved within their own kind; all else stays. Up to 128 signs."""

    def sign(c: Column, by: Column) -> Column:
        out = c
        for first, count in (("0", 10), ("a", 26), ("A", 26)):
            last = chr(ord(first) + count - 1)
            moved = F.char(F.pmod(F.ascii(c) - ord(first) + by, F.lit(count)) + ord(first))
            out = F.when(c.between(first, last), moved).otherwise(out)
        return out

    def shift(half: Column, other: Column, step: Column) -> Column:
        bits = F.array(_hash(key, step, other, 512))  # as an array's element it is made once
        signs = F.split(half, "")
        return F.transform(
            bits, lambda h: F.array_join(F.transform(signs, lambda c, i: sign(c, _number(h, i * 2 + 1, 2))), "")
        )[0]

    half = F.floor(F.length(value) / 2).cast("int")
    out = _rounds(F.substring(value, F.lit(1), half), F.substring(value, half + 1, F.length(value)), shift)
    return F.concat(out["a"], out["b"])


def permuted_secret(value: Column, key: str) -> Column:
    """A secret behind its name (``token = "..``) with the name kept; of any length."""
    name = F.regexp_extract(value, f"^{SECRET_NAME}", 0)
    pieces = F.regexp_extract_all(F.substring(value, F.length(name) + 1, F.length(value)), F.lit(PIECE), F.lit(0))
    return F.concat(name, F.array_join(F.transform(pieces, lambda piece: permuted_text(piece, key)), ""))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string, modulo 10."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)),
    )
    return F.aggregate(each, F.lit(0), lambda x, y: x + y) % 10


def permuted_card(value: Column, key: str) -> Column:
    """A card number with a right check digit as another such one; others as they are."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    body = F.array(permuted_text(F.substring(value, F.lit(1), F.length(value) - 1), key))
    moved = F.transform(
        body, lambda b: F.concat(b, F.pmod(-_check_sum(F.concat(digits(b), F.lit("0"))), F.lit(10)).cast("string"))
    )[0]
    return F.when(_check_sum(digits(value)) == 0, moved).otherwise(value)


def permuted_cards(value: Column, key: str) -> Column:
    """Groups of digits with each card number among them replaced; others as they are.

    A card number is a run of whole groups with 13 to 19 digits and a right check digit. From
    left to right, the longest one at each group counts.
    """
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")

    def some(groups: Column, first: Column, n: Column) -> Column:
        """``n`` groups from place ``first`` on; slice() would go through all of them each time."""
        return F.transform(F.sequence(F.lit(0), n), lambda j: F.when(j < n, F.get(groups, first - 1 + j)))

    def text(groups: Column, first: Column, n: Column) -> Column:
        return F.array_join(some(groups, first, n), "")

    def look(groups: Column, done: Column, i: Column) -> Column:
        most = F.least(F.size(groups) - i + 1, F.lit(19))
        runs = F.transform(
            F.array(some(groups, i, most)),
            lambda near: F.transform(
                F.sequence(most, F.lit(1), F.lit(-1)),
                lambda n: F.struct(digits(F.array_join(F.slice(near, 1, n), "")).alias("digits"), n.alias("n")),
            ),
        )[0]
        fits = F.filter(runs, lambda r: F.length(r["digits"]).between(13, 19))
        found = F.transform(
            F.slice(F.filter(fits, lambda r: _check_sum(r["digits"]) == 0), 1, 1),
            lambda r: F.struct(
                (i + r["n"]).alias("next"),
                F.concat(done["cards"], i.cast("string"), F.lit(":"), r["n"].cast("string"), F.lit(",")).alias("cards"),
            ),
        )
        return F.coalesce(F.get(found, F.lit(0)), F.struct((i + 1).alias("next"), done["cards"].alias("cards")))

    def replaced(found: Column) -> Column:
        groups, cards = found["groups"], found["cards"]
        end = lambda k: F.coalesce(F.get(cards, k)["at"] + F.get(cards, k)["n"], F.lit(1))

        def with_gap(card: Column, k: Column) -> Column:
            number = text(groups, card["at"], card["n"])
            mark = F.regexp_extract(number, "^[ -]?", 0)
            moved = permuted_card(F.substring(number, F.length(mark) + 1, F.length(number)), key)
            return F.concat(text(groups, end(k - 1), card["at"] - end(k - 1)), mark, moved)

        last = end(F.size(cards) - 1)
        return F.concat(F.array_join(F.transform(cards, with_gap), ""), text(groups, last, F.size(groups) - last + 1))

    def places(cards: Column) -> Column:
        """``at`` and ``n`` of each card; they are gathered as text, which grows faster than an array."""
        pairs = F.regexp_extract_all(cards, F.lit("[0-9]+:[0-9]+"), F.lit(0))
        part = lambda pair, count: F.substring_index(pair, ":", count).cast("int")
        return F.transform(pairs, lambda pair: F.struct(part(pair, 1).alias("at"), part(pair, -1).alias("n")))

    start = F.struct(F.lit(1).alias("next"), F.lit("").alias("cards"))
    groups = F.array(F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0)))
    found = F.transform(
        groups,
        lambda g: F.struct(
            g.alias("groups"),
            places(
                F.aggregate(
                    F.sequence(F.lit(1), F.size(g)), start,
                    lambda done, i: F.when(i < done["next"], done).otherwise(look(g, done, i)),
                )["cards"]
            ).alias("cards"),
        ),
    )
    return F.transform(found, replaced)[0]


def permuted_address(value: Column, key: str) -> Column:
    """An IPv4 address as another one."""
    part = [F.split(value, r"\.")[i].cast("long") for i in range(4)]
    out = _rounds(
        part[0] * 256 + part[1], part[2] * 256 + part[3],
        lambda half, other, step: half.bitwiseXOR(_number(_hash(key, step, other), 1, 4)),
    )
    halves = F.array(out["a"], out["b"])
    octets = F.flatten(F.transform(halves, lambda x: F.array(F.shiftright(x, 8), x.bitwiseAND(F.lit(255)))))
    return F.array_join(octets.cast("array<string>"), ".")


def permuted_date(value: Column, key: str) -> Column:
    """A date (yyyy-MM-dd) of the years 1901 to 2096 as another one; others as they are."""
    day = F.date_diff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    many, few = DAY_PARTS[1], DAY_PARTS[0]
    size = lambda step: F.when(step % 2 == 1, few).otherwise(many)
    out = _rounds(
        F.floor(day / many).cast("long"), (day % many).cast("long"),
        lambda half, other, step: F.pmod(half + _number(_hash(key, step, other), 1, 12), size(step)),
    )
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (out["a"] * many + out["b"]).cast("int"))
    return F.when(day.between(0, few * many - 1), moved.cast("string")).otherwise(value)


def _pseudonym(value: Column, key: str) -> Column:
    is_whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    at = F.instr(value, "@")
    name, rest = F.substring(value, F.lit(1), at - 1), F.substring(value, at, F.length(value))
    return (
        F.when(is_whole(SECRET), permuted_secret(value, key))
        .when(at > 0, F.concat(permuted_text(name, key), rest))
        .when(is_whole(ADDRESS), permuted_address(value, key))
        .when(is_whole(DATE), permuted_date(value, key))
        .when(value.startswith("+") | is_whole(SOCIAL), permuted_text(value, key))
        .when(is_whole(CARDS), permuted_cards(value, key))
        .otherwise(permuted_text(value, key))
    )


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text_col`` replaced; other columns stay.

    Replaced are e-mail names, IPv4 addresses, international phone numbers, card numbers with a
    right check digit, social security numbers, dates from 1901 to 2096, and access keys,
    passwords and tokens. A text without any, a null or an empty one stays as it is; only an
    IPv4 address may change its length. Keep ``key`` secret: whoever has it can undo the replacement.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    moved = F.transform(found, lambda value: _pseudonym(value, key))
    between = F.split(text, PERSONAL, -1)
    whole = F.array_join(
        F.zip_with(between, moved, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    holds = text.rlike(MAY_HOLD) & text.rlike(PERSONAL)
    return documents.withColumn(text_col, F.when(holds, whole).otherwise(text))


def secret_key() -> str:
    """The key in ``PSEUDONYM_KEY``, or a new random one, whose pseudonyms nobody can undo or repeat."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonymise(read_corpus(spark, tables_dir, "documents"), secret_key())
