"""Personal data replaced by pseudonyms of the same format.

Valid card numbers, telephone numbers, IP addresses and dates are permuted within
the values their format allows, by a keyed Feistel network; e-mail names and
secrets are permuted character by character.  Equal values get equal pseudonyms,
so documents stay linked, and two values never get the same one.  Everything is
a Spark column expression; the key is a column too, so that no plan or log shows it.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.llm.tables import table, unused_name

ROUNDS = 4

#: What each kind of value looks like.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?<![\w+])\+1 \(\d{3}\) \d{3}-\d{4}(?!\d)",
    "other_phone": (
        r"(?<![\w+.-])\+(?=(?:[ .()-]{0,2}\d){8,15}(?!\d))[1-9]\d{0,2}(?:[ .-](?:\(\d{1,4}\)|\d{1,4})){2,6}(?![\w-])"  # with the country
        r"|(?<![\w+.-])(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4}(?![\w-])"
    ),
    "address": r"(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?!\.?\w)",
    "iso_date": r"(?<![\w-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\w-])",
    "day_first_date": r"(?<![\w/])[0-3]\d/[01]\d/(?:19|20)\d\d(?![\w/])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "secret": r"(?<=(?i:password|token|secret|api_key) ?[=:] ?\"?)[\w+/-]{8,}|(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
}
DATE_FORMATS = {"iso_date": "yyyy-MM-dd", "day_first_date": "dd/MM/yyyy"}
#: Dates are permuted among the 65,536 days from this one on; others stay.
FIRST_DAY = "1900-01-01"
DAYS = 256


def _digest(key: Column, turn: int, kind: str, value: Column) -> Column:
    return F.sha2(F.concat(key, F.lit(f"/{kind}/{turn}/"), value.cast("string")), 256)


def _network(left: Column, right: Column, turn_left: Callable, turn_right: Callable) -> Column:
    """Change each half in turn by what the other one is; returns both as a struct."""
    state = F.struct(left.alias("l"), right.alias("r"))

    def step(now: Column, number: int) -> Column:
        if number % 2:
            return F.struct(now["l"].alias("l"), turn_right(now["r"], now["l"], number).alias("r"))
        return F.struct(turn_left(now["l"], now["r"], number).alias("l"), now["r"].alias("r"))

    turns = F.array(*(F.lit(i) for i in range(ROUNDS)))
    cases = lambda now, turn: _pick(turn, [step(now, i) for i in range(ROUNDS)])
    return F.aggregate(turns, state, cases)


def _pick(turn: Column, choices: list[Column]) -> Column:
    out = F.when(turn == 0, choices[0])
    for number, choice in enumerate(choices[1:], 1):
        out = out.when(turn == number, choice)
    return out


def permuted_pair(key: Column, kind: str, left: Column, right: Column, left_size: Column | int, right_size: Column | int) -> Column:
    """A keyed permutation of the pairs of numbers below the two sizes."""

    def turn(size: Column | int) -> Callable:
        size = F.lit(size) if isinstance(size, int) else size

        def change(half: Column, other: Column, number: int) -> Column:
            amount = F.conv(F.substring(_digest(key, number, kind, other), 1, 15), 16, 10).cast("long")
            return ((half + amount % size) % size).cast("long")

        return change

    return _network(left.cast("long"), right.cast("long"), turn(left_size), turn(right_size))


def permuted_text(key: Column, text: Column) -> Column:
    """A keyed permutation of texts that keeps digits, small and capital letters as such."""

    def change(half: Column, other: Column, number: int) -> Column:
        digest = _digest(key, number, "text", other)

        def shift(character: Column, place: Column) -> Column:
            amount = F.conv(F.substring(F.sha2(F.concat(digest, place.cast("string")), 256), 1, 8), 16, 10).cast("long")
            code, out = F.ascii(character), character
            for first, size in ((48, 10), (65, 26), (97, 26)):
                moved = F.char((code - first + amount) % size + first)
                out = F.when((code >= first) & (code < first + size), moved).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = _network(F.substring(text, F.lit(1), middle), F.substring(text, middle + 1, F.length(text)), change, change)
    return F.concat(halves["l"], halves["r"])


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right but the last doubled."""

    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(place % 2 == 1, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b)


def _card(key: Column, value: Column) -> Column:
    """Keep the first digit and the grouping, permute the others, mend the last."""
    digits = F.regexp_replace(value, r"\D", "")
    inner = F.length(digits) - 2
    size = F.floor(inner / 2).cast("int")
    tens = lambda n: F.pow(F.lit(10), n).cast("long")
    left, right = F.substring(digits, F.lit(2), size), F.substring(digits, size + 2, inner - size)
    new = permuted_pair(key, "card", left, right, tens(size), tens(inner - size))
    body = F.concat(F.substring(digits, 1, 1), F.lpad(new["l"].cast("string"), size, "0"), F.lpad(new["r"].cast("string"), inner - size, "0"))
    whole = F.concat(body, ((10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    return F.when(_luhn_sum(digits) % 10 == 0, _refilled(value, whole)).otherwise(value)


def _refilled(value: Column, digits: Column) -> Column:
    """Put new digits where a value has digits."""
    start = F.struct(F.lit("").alias("done"), F.lit(1).alias("next"))

    def add(now: Column, character: Column) -> Column:
        digit = character.rlike(r"\d")
        return F.struct(
            F.concat(now["done"], F.when(digit, F.substring(digits, now["next"], F.lit(1))).otherwise(character)).alias("done"),
            (now["next"] + digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(value, ""), start, add, lambda now: now["done"])


def _phone(key: Column, value: Column) -> Column:
    """Area and exchange codes from 200 on, which can be dialled, stay so, and lower ones stay lower."""
    area, exchange, line = (F.substring(value, start, size).cast("long") for start, size in ((5, 3), (10, 3), (14, 4)))
    least = [F.when(code < 200, 0).otherwise(200) for code in (area, exchange)]
    sizes = [F.when(code < 200, 20_000).otherwise(80_000) for code in (area, exchange)]
    new = permuted_pair(key, "phone", (area - least[0]) * 100 + F.floor(line / 100), (exchange - least[1]) * 100 + line % 100, *sizes)
    codes = [(F.floor(new[half] / 100) + first).cast("int") for half, first in zip("lr", least, strict=True)]
    return F.format_string("+1 (%03d) %03d-%02d%02d", *codes, *((new[half] % 100).cast("int") for half in "lr"))


def _other_phone(key: Column, value: Column) -> Column:
    """Keep the country and the grouping, permute the digits after it."""
    country = F.regexp_extract(value, r"^(?:\+\d+)?", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _refilled(rest, permuted_text(key, F.regexp_replace(rest, r"\D", ""))))


def _address(key: Column, value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    new = permuted_pair(key, "address", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65_536, 65_536)
    return F.concat_ws(".", *(number.cast("string") for half in "lr" for number in (F.floor(new[half] / 256), new[half] % 256)))


def _date(key: Column, value: Column, form: str) -> Column:
    """Values that aren't dates of the calendar, or too far off, stay."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = permuted_pair(key, "date", F.floor(day / DAYS), day % DAYS, DAYS, DAYS)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (new["l"] * DAYS + new["r"]).cast("int"))
    return F.when((day >= 0) & (day < DAYS * DAYS), F.date_format(moved, form)).otherwise(value)


def pseudonym(key: Column, value: Column) -> Column:
    """The pseudonym of a value that one of the patterns found."""
    whole = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    at = F.instr(value, "@")
    out = F.when(at > 0, F.concat(permuted_text(key, F.substring(value, F.lit(1), at - 1)), F.substring(value, at, F.length(value))))
    out = out.when(whole["phone"], _phone(key, value)).when(whole["other_phone"], _other_phone(key, value)).when(whole["address"], _address(key, value))
    for kind, form in DATE_FORMATS.items():
        out = out.when(whole[kind], _date(key, value, form))
    out = out.when(whole["card"], _card(key, value))
    aws = F.concat(F.lit("AKIA"), permuted_text(key, F.substring(value, F.lit(5), F.length(value))))
    return out.when(value.startswith("AKIA"), aws).otherwise(permuted_text(key, value))


def with_pseudonyms(documents: DataFrame, key: str, text: str = "text", result: str | None = None) -> DataFrame:
    """Replace personal data in ``text``; ``result`` gets the number of values changed.

    Null texts stay null and count as having none.  Numbers that fail their check
    digit and dates that don't exist are left alone.
    """
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    found, new, secret = (unused_name(documents, name) for name in ("found", "new", "secret"))
    one_row = documents.sparkSession.createDataFrame(pa.table({"key": [key]}))
    changed = documents.withColumn(secret, one_row.scalar()).withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    changed = changed.withColumn(new, F.transform(found, lambda value: pseudonym(F.col(secret), value)))
    filled = F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit(""))))
    if result:
        pairs = F.zip_with(found, new, lambda a, b: (a != b).cast("long"))
        count = F.aggregate(pairs, F.lit(0).cast("long"), lambda a, b: a + b)
        changed = changed.withColumn(result, F.coalesce(count, F.lit(0)))
    return changed.withColumn(text, F.when(F.size(found) > 0, F.array_join(filled, "")).otherwise(F.col(text))).drop(found, new, secret)


def session_key(spark: SparkSession) -> str:
    """The key set as ``spark.placestat.pseudonyms.key``, or a new one for this run."""
    return spark.conf.get("spark.placestat.pseudonyms.key", None) or secrets.token_hex(16)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its text with pseudonyms, and how many values were replaced."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(documents, session_key(spark), result="n_replaced")
