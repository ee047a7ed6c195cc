"""Personal data in texts: proposed by pattern, confirmed by checksum, scored by context.

For each kind a regular expression proposes spans. Digits or letters are then
checked: the parts of an address, the Luhn digit of a card, the mod-97 digits
of a bank account. Words near a span, on either side, raise its score, and a
kind without a checksum needs them to count at all. All of it is built from Spark
SQL expressions, and every text is searched as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.rules import let

#: Marks the matches; where a text has this private character itself, another one takes its place.
_MARK, _OTHER = "", ""
CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    """Four numbers up to 255."""
    return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has the right last digit by Luhn's rule."""
    n = F.length(digits)

    def value(k: Column) -> Column:
        d = F.substring(digits, n - k, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda a, k: a + value(k))
    return total % 10 == 0


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    # WHEN keeps the checksum away from the many numbers of another length.
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def passes_mod97(account: Column) -> Column:
    """Whether an international account number without blanks leaves 1 when divided by 97."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def step(rest: Column, k: Column) -> Column:
        code = F.ascii(F.substring(turned, k, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _is_account(match: Column) -> Column:
    return passes_mod97(F.replace(match, F.lit(" "), F.lit("")))


#: Countries by the length of their account numbers, without blanks.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """An account number as long as its country has it, so that words and numbers behind it stay out."""
    kinds = (f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. `score` is that of a confirmed span without any context word."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


# The possessive quantifiers and look-behinds do not change what is found. They keep the search
# linear and without recursion on very long runs of letters or digits.
_LOCAL = "[A-Za-z0-9._%+-]"
BASE = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.6, "phone|call|tel|mobile|fax"),
)
ADDED = (
    Kind("account", _account_pattern(), _is_account, 0.9, "iban|account|bank|konto"),
    Kind("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3, "ssn|social security"),
)
CONTEXT_BONUS = 0.3


def _starts(sizes: Column) -> Column:
    """Sums of all earlier elements of an array.

    Sums of blocks of about the square root of its size come first, so that
    an element adds up little more than its own block.
    """
    def all_starts(block: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / block).cast("int")),
            lambda b: F.aggregate(F.slice(sizes, b * block + 1, block), F.lit(0), lambda a, n: a + n),
        )
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
        return let(
            before,
            lambda a: F.transform(
                sizes,
                lambda _, i: F.aggregate(
                    F.slice(sizes, i - i % block + 1, i % block), F.get(a, F.floor(i / block).cast("int")), lambda s, n: s + n
                ),
            ),
        )

    return let(F.ceil(F.sqrt(F.size(sizes))).cast("int"), all_starts)


def _around(parts: Column, i: Column) -> Column:
    """The `CONTEXT_CHARS` characters on each side of part `i` of a text, with a line break between the sides.

    So many parts always hold so many characters: every other one is a match,
    of two characters at least. This reads only what is near, where a search
    from the start of the text would make many matches in a long text slow.
    """
    n = F.lit(CONTEXT_CHARS)
    before = F.transform(F.slice(parts, F.greatest(i - n, F.lit(0)) + 1, F.least(i, n)), lambda p: F.right(p, n))
    after = F.transform(F.slice(parts, i + 2, n), lambda p: F.left(p, n))
    return F.concat_ws("\n", F.right(F.array_join(before, ""), n), F.left(F.array_join(after, ""), n))


def spans_of(text: Column, kind: Kind) -> Column:
    """The spans of one kind in `text`: structs of kind, start, end (exclusive, in code points) and score."""
    marked = F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}")

    def found(parts: Column) -> Column:
        # Matches and what lies between them take turns, and a text begins between matches.
        proposed = F.filter(parts, lambda _, i: i % 2 == 1)
        starts = let(F.transform(parts, F.length), _starts)

        def span(match: Column, k: Column, start: Column) -> Column:
            near = F.lower(_around(parts, 2 * k + 1)).rlike(kind.context)
            score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            return F.struct(
                F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), F.least(score, F.lit(1.0)).alias("score")
            )

        return let(
            starts,
            lambda s: F.filter(
                F.transform(
                    proposed, lambda m, k: F.when(F.coalesce(kind.confirmed(m), F.lit(False)), span(m, k, F.get(s, 2 * k + 1)))
                ),
                lambda x: x.isNotNull(),
            ),
        )

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return let(F.split(marked, _MARK, -1), lambda parts: F.when(F.size(parts) > 1, found(parts)).otherwise(none))


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The spans of personal data in each text of `docs` (doc_id, text): a row (doc_id, base, added) per row.

    `base` has email addresses, network addresses, payment cards and phone
    numbers, each as soon as its own check passes. `added` has account and
    social security numbers with at least `min_score`. Spans are in order of
    kind, then start. A null text counts as empty and has none.
    """
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _MARK, _OTHER)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    added = F.concat(*(spans_of(F.col("text"), k) for k in ADDED))
    return rows.select(
        "doc_id",
        *(spans_of(F.col("text"), k).alias(k.name) for k in BASE),
        F.filter(added, lambda s: s["score"] >= min_score).alias("added"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in all documents of `folder`."""
    rows = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.concat(*(F.col(k.name) for k in BASE))
    return rows.select(
        "doc_id",
        *(F.size(k.name).cast("bigint").alias(f"n_{k.name}") for k in BASE),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, "added")).alias("spans"),
        (F.size(base) + F.size("added")).cast("bigint").alias("n_spans"),
    )
