"""Personal data in texts replaced by surrogates, with SQL functions only.

Found are e-mail addresses, phone numbers, IP addresses, payment card and
social security numbers, access tokens, and names that follow a form of
address. Each gets a surrogate of its own kind and format, derived from a key:

* Numbers are permuted among all numbers of their format (a keyed Feistel
  network over their digits), so two numbers never share a surrogate. Only
  numbers that pass their check digit are taken for cards, and they still do.
* E-mail addresses, tokens and names are derived from a keyed hash. A name's
  surrogate keeps its script and gender. The gender is read from the first name,
  not from the form of address, and first and last names are replaced each by
  itself, so "Ms Ada Byron", "Dr Ada Byron" and "Ms Byron" remain one person. Before anything is replaced, all surrogates of this kind
  in the corpus are checked for collisions, and the key is varied until there
  are none.

The same entity has the same surrogate in every text, whatever its letter
case. Defined results: a null text stays null; texts without personal data
stay as they are, byte for byte; repeated rows are treated alike.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MALE = r"Mr|Herrn?|Monsieur|M\.|Señor|Sr|Don|Sir|Lord|Господин|господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña|Doctora|Dra|Madam|Lady|Госпожа|госпожа"
_NEUTRAL = "Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesora?|Maître|Rev|Reverend"
_TITLES = rf"(?:(?:{_MALE}|{_FEMALE}|{_NEUTRAL})\.? )++"
_NAME = r"\p{Lu}[\p{L}'’-]+"
#: Most women's first names end in one of these letters, and most men's don't. The exceptions are frequent names of Europe and America.
_FEMALE_ENDINGS = "aeàèéhiyая"
_WOMEN = ("agnes alison ann astrid beatriz carmen carol consuelo doris dolores edith ellen frances gertrud helen ingrid isabel jasmin jennifer joan karen karin "
          "kathleen lauren margaret marion maribel megan mercedes pilar raquel rocío rosario sharon soledad susan любовь").split()
_MEN = ("alexandre andré andrea andy anthony antoine bernie claude dave enrique étienne eugene felipe gary george guillaume guy harry henri henry hugh jay jeremy jerry "
        "jorge josé joseph joshua keith kenneth kyle larry luca luke maurice mike moritz nikita philippe pierre ralph rené ricky roy rudi steve terry timothy tony "
        "uwe vicente wayne william илья никита").split()

#: One more digit of a phone number, after what may stand between two.
_DIGIT = r"(?:\)?[ \u00A0\u202F./-]?\(?\d)"
_DATE = r"\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d)"

#: What is looked for, by kind. Where several fit at one place, the first counts.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?:[0-9a-fA-F]{32,}+|AKIA[0-9A-Z]{16}|(?:sk|ghp|xoxb)[-_][A-Za-z0-9]{16,}+)(?![A-Za-z0-9])",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|(?:\+1)?[2-9]\d\d[2-9]\d{6}(?!\d)",
    # Lengths other than 16, each with the first digits of its issuers.
    "other_card": (r"(?:3[47]\d\d[ -]?\d{6}[ -]?\d{5}|3(?:0[0-5]|[689]\d)\d[ -]?\d{6}[ -]?\d{4}"
                   r"|6\d{3}(?:\d{15}|(?:[ -]\d{4}){3}[ -]\d{3}))(?!\d)"),
    "card": r"\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?![\d-])",
    # With a country's code; with a leading 0; Spanish ones, which have neither.
    "other_phone": (rf"(?:(?:\+|00)[1-9]{_DIGIT}{{8,13}}|(?!{_DATE})\(?0[1-9]{_DIGIT}{{7,10}}"
                    r"|(?<!\d )(?:[679]\d\d \d{3} \d{3}|[89]\d \d{3} \d\d \d\d|[6-9]\d\d \d\d \d\d \d\d)(?! \d))(?!\d)"),
    "name": rf"{_TITLES}{_NAME}(?: {_NAME})?",
}


def _pattern(*kinds: str) -> str:
    """One pattern for several kinds. A look at the first character spares most places the longer ones."""
    number = r"(?=[\d+(])(?<![\d.])"
    begins = {"name": r"(?<!\p{L})(?=[DFHLMPRSГг])", "other_phone": number + r"(?<!\d[/-])", **dict.fromkeys(["ip", "phone", "other_card", "card", "ssn"], number)}
    return r"(?<![A-Za-z0-9])(?:" + "|".join(f"{begins.get(k, '')}(?:{PATTERNS[k]})" for k in kinds) + ")"


ANY = _pattern(*PATTERNS)
#: Kinds whose surrogates come from a hash, so that two could coincide.
HASHED = _pattern("email", "secret", "name")
FEISTEL_ROUNDS = 4


def _keyed(key: str, *parts: Column | str) -> Column:
    """A keyed hash as 64 hex digits."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _shift(value: Column, by: Column, modulus: int, key: str, label: str) -> Column:
    """``value`` moved by a keyed amount that depends on ``by``."""
    amount = F.conv(F.substring(_keyed(key, label, by.cast("string")), 1, 14), 16, 10).cast("long")
    return F.pmod(value + F.pmod(amount, F.lit(modulus)), F.lit(modulus))


def _permute(pairs: Column, left: int, right: int, key: str, label: str) -> Column:
    """An array of number pairs (a below ``left``, b below ``right``), permuted among all such pairs."""
    for i in range(FEISTEL_ROUNDS):
        if i % 2 == 0:
            pairs = F.transform(pairs, lambda p, i=i: F.struct(_shift(p["a"], p["b"], left, key, f"{label}{i}").alias("a"), p["b"].alias("b")))
        else:
            pairs = F.transform(pairs, lambda p, i=i: F.struct(p["a"].alias("a"), _shift(p["b"], p["a"], right, key, f"{label}{i}").alias("b")))
    return pairs


def _pair(a: Column, b: Column) -> Column:
    return F.array(F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")))


def _padded(number: Column, digits: int) -> Column:
    return F.lpad(number.cast("string"), digits, "0")


def _first(pairs: Column, build) -> Column:
    """What ``build`` makes of the pair, which is computed once."""
    return F.element_at(F.transform(pairs, build), 1)


def _phone(found: Column, key: str) -> Column:
    """Area and line are permuted together; the exchange by itself, but 555, which marks invented numbers, stays."""
    digits = F.regexp_replace(found, r"\D", "")
    area, exchange, line = F.substring(digits, -10, 3), F.substring(digits, -7, 3), F.substring(digits, -4, 4)
    moved = lambda x: _permute(_pair(x.cast("long") / 10, x.cast("long") % 10), 100, 10, key, "exchange")
    joined = lambda p: _padded(p["a"] * 10 + p["b"], 3)
    other = _first(moved(exchange), joined)
    exchange = F.when(exchange == "555", "555").when(other == "555", _first(moved(F.lit("555")), joined)).otherwise(other)
    return _first(_permute(_pair(area, line), 1000, 10_000, key, "phone"), lambda p: F.regexp_replace(
        found, F.lit(r"(\d{3})(\D*)(\d{3})(\D*)(\d{4})$"), F.concat(_padded(p["a"], 3), F.lit("$2"), exchange, F.lit("$4"), _padded(p["b"], 4))))


def _with_digits(found: Column, digits: Column) -> Column:
    """``found`` with other digits, as many as it has, and all else in its place."""
    return F.array_join(F.zip_with(F.split(found, r"\d", -1), F.split(digits, ""), lambda between, d: F.concat(between, F.coalesce(d, F.lit("")))), "")


def _other_phone(found: Column, key: str) -> Column:
    """The last seven digits are permuted, so a number written with and without its country's code remains one."""
    digits = F.regexp_replace(found, r"\D", "")
    return _first(_permute(_pair(F.substring(digits, -7, 3), F.substring(digits, -4, 4)), 1000, 10_000, key, "other phone"), lambda p: _with_digits(
        found, F.concat(F.regexp_extract(digits, r"^(\d*)\d{7}$", 1), _padded(p["a"], 3), _padded(p["b"], 4))))


def _ip(found: Column, key: str) -> Column:
    part = lambda i: F.element_at(F.split(found, r"\."), i).cast("long")
    return _first(_permute(_pair(part(1) * 256 + part(2), part(3) * 256 + part(4)), 65536, 65536, key, "ip"), lambda p: F.concat_ws(
        ".", *[x.cast("string") for half in (p["a"], p["b"]) for x in (F.shiftright(half, 8), half.bitwiseAND(F.lit(255)))]))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a card number's first 15 digits."""
    total = F.lit(0)
    for i in range(15):
        d = F.substring(digits, i + 1, 1).cast("int")
        total = total + (d if i % 2 else F.when(d > 4, 2 * d - 9).otherwise(2 * d))
    return total


def _card(found: Column, key: str) -> Column:
    """The first digit names the issuer and stays; the last moves as the check digit does."""
    digits = F.regexp_replace(found, r"\D", "")
    last = F.substring(digits, 16, 1).cast("int") + _check_sum(digits)
    head = _first(_permute(_pair(F.substring(digits, 2, 7), F.substring(digits, 9, 7)), 10**7, 10**7, key, "card"),
                  lambda p: F.concat(F.substring(digits, 1, 1), _padded(p["a"], 7), _padded(p["b"], 7)))
    whole = F.element_at(F.transform(F.array(head), lambda h: F.concat(h, F.pmod(last - _check_sum(h), F.lit(10)).cast("string"))), 1)
    return F.element_at(F.transform(F.array(whole), lambda w: F.regexp_replace(
        found, F.lit(r"^\d{4}(\D?)\d{4}(\D?)\d{4}(\D?)\d{4}$"),
        F.concat(F.substring(w, 1, 4), F.lit("$1"), F.substring(w, 5, 4), F.lit("$2"), F.substring(w, 9, 4), F.lit("$3"), F.substring(w, 13, 4)))), 1)


def _other_card(found: Column, key: str) -> Column:
    """The ten digits before the last are permuted; the last moves as the check digit does."""
    digits = F.regexp_replace(found, r"\D", "")
    total = lambda ten: _check_sum(F.lpad(ten, 15, "0"))
    last = F.substring(digits, -1, 1).cast("int") + total(F.substring(digits, -11, 10))
    ten = _first(_permute(_pair(F.substring(digits, -11, 5), F.substring(digits, -6, 5)), 10**5, 10**5, key, "other card"),
                 lambda p: F.concat(_padded(p["a"], 5), _padded(p["b"], 5)))
    return F.element_at(F.transform(F.array(ten), lambda t: _with_digits(
        found, F.concat(F.regexp_extract(digits, r"^(\d*)\d{11}$", 1), t, F.pmod(last - total(t), F.lit(10)).cast("string")))), 1)


def _ssn(found: Column, key: str) -> Column:
    digits = F.replace(found, F.lit("-"), F.lit(""))
    return _first(_permute(_pair(F.substring(digits, 1, 5), F.substring(digits, 6, 4)), 10**5, 10**4, key, "ssn"), lambda p: F.concat(
        F.substring(_padded(p["a"], 5), 1, 3), F.lit("-"), F.substring(_padded(p["a"], 5), 4, 2), F.lit("-"), _padded(p["b"], 4)))


def _syllables(digest: Column, n: int, cyrillic: Column) -> Column:
    """An invented name of n syllables, in the script asked for."""
    def spell(d: Column, consonants: str, vowels: str) -> Column:
        letters = [F.split(F.translate(F.substring(d, 1 + i * n, n), "0123456789abcdef", x), "") for i, x in enumerate((consonants, vowels))]
        return F.array_join(F.zip_with(*letters, lambda c, v: F.concat(c, v)), "")
    return F.initcap(F.element_at(F.transform(F.array(digest), lambda d: (
        F.when(cyrillic, spell(d, "бдфгклмнпрствзжх", "аеиоуаеиоуаеиоуа")).otherwise(spell(d, "bdfgklmnprstvzjh", "aeiouaeiouaeioua")))), 1))


def _name(found: Column, key: str) -> Column:
    titles = F.regexp_extract(found, f"^{_TITLES}", 0)
    words = F.split(F.regexp_replace(found, f"^{_TITLES}", ""), " ")
    first, cyrillic = F.lower(F.element_at(words, 1)), found.rlike(r"\p{IsCyrillic}")
    female = first.isin(_WOMEN) | ~first.isin(_MEN) & first.rlike(f"[{_FEMALE_ENDINGS}]$")
    ending = F.when(cyrillic, F.when(female, "на").otherwise("н")).otherwise(F.when(female, "na").otherwise("n"))
    given = F.concat(_syllables(_keyed(key, "given", first), 4, cyrillic), ending)
    last = _syllables(_keyed(key, "last", F.lower(F.element_at(words, -1))), 8, cyrillic)
    return F.concat(titles, F.concat_ws(" ", F.when(F.size(words) > 1, given), last))


def _secret(found: Column, key: str) -> Column:
    """The same prefix and length, letters in the same case."""
    token = F.lower(found)
    prefix = F.regexp_extract(found, r"^(AKIA|(?:sk|ghp|xoxb)[-_])?", 0)
    digits = F.substring(F.concat(_keyed(key, "secret", token), F.repeat(_keyed(key, "more", token), 1 + F.length(found) / 64)),
                         F.lit(1), F.length(found) - F.length(prefix))
    return F.concat(prefix, F.when(found == F.upper(found), F.upper(digits)).otherwise(digits))


def _email(found: Column, key: str) -> Column:
    digest = _keyed(key, "email", F.lower(found))
    made = F.concat(F.lower(_syllables(digest, 3, F.lit(False))), F.lit("."), F.substring(digest, 7, 14), F.lit("@example.org"))
    return F.when((found == F.upper(found)) & found.rlike("[A-Z]"), F.upper(made)).otherwise(made)


def _hashed(found: Column, key: str) -> Column:
    """The replacement of an entity of a ``HASHED`` kind."""
    return (F.when(F.contains(found, F.lit("@")), _email(found, key))
            .when(found.rlike(f"^{PATTERNS['secret']}$"), _secret(found, key)).otherwise(_name(found, key)))


def _is_kind(found: Column, kind: str) -> Column:
    return found.rlike(f"^(?:{PATTERNS[kind]})$")


def _no_card(found: Column) -> Column:
    """Whether digits in a card's format fail the check digit, so that they are some other number."""
    return found.rlike(r"^\d[\d -]{13,}$") & (_is_kind(found, "card") | _is_kind(found, "other_card")) & ~F.call_function("luhn_check", F.regexp_replace(found, "[ -]", ""))


def surrogate(found: Column, key: str) -> Column:
    """The replacement of one found entity."""
    is_kind = lambda kind: _is_kind(found, kind)
    return (F.when(found.rlike(f"^{HASHED}$"), _hashed(found, key)).when(_no_card(found), found)
            .when(is_kind("ip"), _ip(found, key)).when(is_kind("phone"), _phone(found, key))
            .when(is_kind("other_card"), _other_card(found, key)).when(is_kind("card"), _card(found, key))
            .when(is_kind("ssn"), _ssn(found, key)).otherwise(_other_phone(found, key)))


def collisions(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that different entities of the corpus would share."""
    return (docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(HASHED), F.lit(0))).alias("found"))
            .groupBy(F.lower("found").alias("entity")).agg(F.min("found").alias("found"))
            .select("entity", F.lower(_hashed(F.col("found"), key)).alias("surrogate"))
            .groupBy("surrogate").agg(F.count("*").alias("entities")).filter("entities > 1"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates in its texts; ``count_col`` names a new column for how many entities each had."""
    for attempt in count():
        used = f"{key}\x1e{attempt}"
        if collisions(docs, used, text_col).isEmpty():
            break
    found_col = "_found_" + "_".join(docs.columns)  # a name that no column has
    text, found = F.col(text_col), F.col(f"`{found_col}`")
    # The texts between entities and the surrogates, in turn.
    woven = F.zip_with(F.split(text, ANY, -1), found, lambda between, entity: F.when(entity.isNull(), between).otherwise(F.concat(between, surrogate(entity, used))))
    columns = {text_col: F.when(F.size(found) > 0, F.array_join(woven, "")).otherwise(text)}
    if count_col:
        columns[count_col] = F.greatest(F.size(F.filter(found, lambda entity: ~_no_card(entity))), F.lit(0))
    return (docs.withColumn(found_col, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
            .withColumns(columns).drop(found_col))
