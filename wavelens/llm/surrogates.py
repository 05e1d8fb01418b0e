"""Replacing personal data and secrets by consistent made-up values, in DataFrame functions only."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.storage import stored

# Titles that tell a gender, by language.
TITLES = {"f": ("Frau", "Madame", "Mrs", "Ms", "Señora", "Госпожа"),
          "m": ("Herr", "Monsieur", "Mr", "Señor", "Господин")}
# Given names used as replacements, by gender and script.
GIVEN_NAMES = {
    ("f", "latin"): ("Alina", "Anna", "Carla", "Clara", "Diana", "Elena", "Emma", "Ida", "Irene", "Julia", "Laura", "Lena",
                     "Lucia", "Maria", "Marta", "Nina", "Nora", "Olga", "Paula", "Rosa", "Sara", "Silvia", "Teresa", "Vera"),
    ("m", "latin"): ("Adrian", "Albert", "Anton", "Bruno", "Daniel", "David", "Emil", "Felix", "Gabriel", "Hugo", "Jonas", "Julian",
                     "Leon", "Lucas", "Martin", "Max", "Oscar", "Otto", "Paul", "Robert", "Samuel", "Simon", "Tomas", "Victor"),
    ("f", "cyrillic"): ("Алина", "Анна", "Вера", "Дарья", "Елена", "Ирина", "Марина", "Мария", "Надежда", "Нина", "Ольга", "Софья"),
    ("m", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Игорь", "Кирилл", "Максим", "Никита", "Олег", "Павел", "Юрий"),
}
VOWELS = {"latin": "aeiou", "cyrillic": "аеиоу"}
CONSONANTS = {"latin": "bdklmnrstv", "cyrillic": "бдклмнрств"}

NAME_WORD = r"\p{Lu}[\p{L}'’-]*\p{L}"
PATTERNS = {
    # At most 64 characters before "@"; the bounds keep the search linear and its stack flat.
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,30}[A-Za-z]{2,63}",
    # In quotes, any password and tokens of 9 characters or more, as shorter ones are words of program code.
    # Without quotes, 6 characters or more with a letter and a digit among them, unless they name a function.
    "secret": r"""(?i:(?:password|passwd|secret)["']?\s{0,3}[=:]\s{0,3}"""
              r"""|(?:token|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}(?=.[^\s"']{8}))(?:"[^\s"]++"|'[^\s']++')"""
              r"""|(?i:(?:password|passwd|secret|token|api[_-]?key|access[_-]?key)\s{0,3}[=:]\s{0,3}|\bbearer\s{1,3})"""
              r"""(?=[^\s"'(),;&<>]{0,200}\d)(?=[^\s"'(),;&<>]{0,200}[A-Za-z])[^\s"'(),;&<>]{6,}+(?!\()""",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)",
    # All eight groups, or a first group of four digits and "::" further on.
    "ipv6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?=[A-Fa-f:]{0,30}\d)[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    # 16 digits, or 15 in groups of 4, 6 and 5; other lengths are mostly time stamps and serial numbers.
    "card": r"(?<![\d.])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    # "+" and 7 to 15 digits; an area code in brackets; a leading 0 that begins no date; groups of 3, 3 and 4.
    "phone": r"(?<![\d+])\+\d(?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?\d){6,14}(?!\d)"
             r"|(?<!\d)\(\d{2,5}\)(?:[ ./-]?\d){5,10}(?!\d)"
             r"|(?<![\d+.,/-])0(?!\d[./-]\d\d[./-](?:19|20)\d\d)\d{1,4}[ ./-]\d(?:[ ./-]?\d){5,9}(?!\d)"
             r"|(?<![\d+.,/-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "person": rf"\b(?:{'|'.join(sum(TITLES.values(), ()))})\.? {NAME_WORD}(?: {NAME_WORD}){{0,2}}",
}


def _any_entity() -> str:
    groups, parts = 0, []
    for pattern in PATTERNS.values():
        if r"\1" in pattern:
            groups += 1
            pattern = pattern.replace(r"\1", rf"\{groups}")
        parts.append(pattern)
    return "|".join(parts)


ANY_ENTITY = _any_entity()
# What stands before the secret itself.
SECRET_HEAD = r"""^(?i:bearer)\s+|^[^=:]*[=:]\s*["']?"""
# Every entity has one of these, which most texts lack; a search for it is much cheaper.
HINT = rf"[0-9@]|[=:]\s{{0,3}}[\"']|(?:{'|'.join(sum(TITLES.values(), ()))})\.? "


def kind_of(entity: Column) -> Column:
    """The first type whose pattern the whole entity fits."""
    return F.coalesce(*(F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()))


def same_entity(entity: Column, kind: Column) -> Column:
    """What writings of one entity have in common: digits for numbers, for secrets only what is secret; otherwise
    case is ignored."""
    compact = F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")
    bare = F.regexp_replace(F.regexp_replace(entity, SECRET_HEAD, ""), r"""["']$""", "")
    return (F.when(kind.isin("phone", "card", "iban", "ssn"), compact)
            .when(kind == "secret", F.lower(bare)).otherwise(F.lower(entity)))


def _bound(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with the value computed once, however often the result refers to it."""
    return F.transform(F.array(value), make)[0]


def _number(digest: Column, at: Column) -> Column:
    """A number from 0 to 255, drawn from the digest by a position."""
    return F.conv(F.substring(digest, 2 * (at % 64) + 1, F.lit(2)), 16, 10).cast("int")


def _reshaped(value: Column, digest: Column) -> Column:
    """``value`` with each digit and letter drawn anew from the digest; all else stays in place.

    Draws go by the count of digits and letters before, so separators make no difference.  Letters
    of a hexadecimal number stay hexadecimal.
    """
    def drawn(at: Column) -> Column:
        c = F.substring(value, at, F.lit(1))
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), at), r"[^\p{L}\p{N}]", ""))
        letters = F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)
        return _bound(_number(digest, before), lambda n: (
            F.when(c.rlike(r"\p{N}"), (n % 10).cast("string"))
            .when(c.rlike(r"\p{Lu}"), F.char(65 + n % letters))
            .when(c.rlike(r"\p{L}"), F.char(97 + n % letters)).otherwise(c)))

    return F.when(value == "", value).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), drawn), ""))


def _luhn_sum(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        d = F.substring(digits, at, F.lit(1)).cast("int") * (1 + (F.length(digits) - at) % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add)


def _checked(new: Column, old: Column) -> Column:
    """A new card number, with a right check digit if the old one has that."""
    most = new.substr(F.lit(1), F.length(new) - 1)
    check = (10 - _luhn_sum(F.concat(F.regexp_replace(most, r"\D", ""), F.lit("0"))) % 10) % 10
    valid = _luhn_sum(F.regexp_replace(old, r"\D", "")) % 10 == 0
    return F.when(valid, F.concat(most, check.cast("string"))).otherwise(new)


def _script(word: Column) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), F.lit("cyrillic")).otherwise(F.lit("latin"))


def _surname(value: Column, digest: Column) -> Column:
    """Four syllables in the script of ``value``."""
    letters = F.create_map(*(F.lit(x) for s in VOWELS for x in (s, CONSONANTS[s] + VOWELS[s])))[_script(value)]

    def syllable(i: Column) -> Column:
        return F.concat(F.substring(letters, 1 + _number(digest, 2 * i) % 10, F.lit(1)),
                        F.substring(letters, 11 + _number(digest, 2 * i + 1) % 5, F.lit(1)))

    return F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), syllable), ""))


def _person(value: Column, family: Column, attempt: Column, key: Column) -> Column:
    """Title kept; given names of the title's gender, in the script of the original; then ``family``.

    Every third attempt adds a part to the given names, so that they never run out.
    """
    words = F.split(value, " ")
    gender = F.when(F.regexp_replace(words[0], r"\.", "").isin(*TITLES["f"]), F.lit("f")).otherwise(F.lit("m"))
    names = F.create_map(*(F.lit(x) for (g, s), given in GIVEN_NAMES.items() for x in (g + s, " ".join(given))))
    choice = F.split(names[F.concat(gender, _script(F.element_at(words, -1)))], " ")

    def given(word: Column) -> Column:
        return _bound(F.sha2(F.concat(key, F.lower(word)), 512), lambda digest: F.array_join(F.transform(
            F.sequence(F.lit(0), F.floor(attempt / 3).cast("int")),
            lambda i: choice[_number(digest, i) % F.size(choice)]), "-"))

    return F.array_join(F.transform(words, lambda word, at: F.when(at == 0, word).when(
        at == F.size(words) - 1, family).otherwise(given(word))), " ")


def surrogate(entity: Column, kind: Column, same: Column, attempt: Column, family: Column, secret: str) -> Column:
    """The replacement of an entity under a secret key; another ``attempt`` gives another one.

    ``family`` is the new surname of a person, the same for all who share one.

    Countries of phone numbers and accounts and top-level domains stay.  From the fourth attempt on,
    e-mail addresses and secrets grow by digits, as short ones have few alternatives.
    """
    key = F.concat(F.lit(secret), F.lit("\0"), attempt.cast("string"), F.lit("\0"), kind, F.lit("\0"))
    head = (F.when(kind == "secret", F.regexp_extract(entity, SECRET_HEAD, 0))
            .when(kind.isin("phone", "iban"), F.regexp_extract(
                entity, r"^\+\d{1,3}(?=[ .-])|^\+\d|^\(?0|^[A-Z]{2}", 0)).otherwise(F.lit("")))
    tail = (F.when(kind == "secret", F.regexp_extract(entity, r"""["']$""", 0))
            .when(kind == "email", F.regexp_extract(entity, "@.*$", 0)).otherwise(F.lit("")))

    def made_secret(core: Column, digest: Column, more: Column) -> Column:
        # Drawn in pieces, as the work for one grows with the square of its length.
        pieces = F.regexp_extract_all(core, F.lit("(?s).{1,64}"), F.lit(0))
        return F.concat(F.array_join(F.transform(pieces, lambda piece, at: _bound(
            F.sha2(F.concat(digest, at.cast("string")), 512), lambda own: _reshaped(piece, own))), ""), more)

    def made(x: Column) -> Column:
        digest = x["digest"]
        core = entity.substr(F.length(x["head"]) + 1, F.length(entity) - F.length(x["head"]) - F.length(x["tail"]))
        more = F.when(attempt >= 3, F.translate(F.substring(digest, 101, 12), "abcdef", "012345")).otherwise("")
        octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.when(
            i == 0, 1 + _number(digest, i) % 223).otherwise(_number(digest, i)).cast("string"))
        groups = F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.substring(digest, 4 * i + 1, F.lit(4)))
        return (F.when(kind == "ip", F.array_join(octets, "."))
                .when(kind == "ipv6", F.concat(F.lit("2001:db8:"), F.array_join(groups, ":")))
                .when(kind == "surname", _surname(entity, digest))
                .when(kind == "person", _person(entity, family, attempt, key))
                .when(kind == "secret", F.concat(x["head"], made_secret(core, digest, more), x["tail"]))
                .otherwise(_bound(_reshaped(core, digest), lambda new: (
                    F.when(kind == "card", _checked(new, entity))
                    .when(kind == "email", F.concat(new, more, F.lit("@example."),
                                                    F.substring_index(entity, ".", -1)))
                    .otherwise(F.concat(x["head"], new, x["tail"]))))))

    return _bound(F.struct(F.sha2(F.concat(key, same), 512).alias("digest"), head.alias("head"), tail.alias("tail")),
                  made)


def distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(``kind``, ``same``, ``attempt``) such that different entities get different surrogates, none
    of which is itself an entity of the corpus.

    ``entities`` has distinct (``kind``, ``same``, ``entity``, ``family``).  Of those that would share a
    surrogate, the smallest keeps it and the others try again.
    """
    real = entities.groupBy("kind", "same").agg(F.min("entity").alias("entity"), F.min("family").alias("family"))
    waiting, settled = real.withColumn("attempt", F.lit(0)), None
    while True:
        tried = waiting.withColumn("new", same_entity(_surrogate_of_row(secret), F.col("kind")))
        taken = real.select("kind", F.col("same").alias("new"), F.lit("").alias("first"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "new", F.lit("").alias("first")))
        first = (taken.unionByName(tried.select("kind", "new", F.col("same").alias("first")))
                 .groupBy("kind", "new").agg(F.min("first").alias("first")))
        judged = stored(tried.join(first, ["kind", "new"]).withColumn("kept", F.col("same") == F.col("first")))
        kept = judged.where("kept")
        settled = kept if settled is None else settled.unionByName(kept)
        waiting = judged.where("NOT kept").select("kind", "same", "entity", "family", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return settled.select("kind", "same", "attempt")


def _surrogate_of_row(secret: str) -> Column:
    return surrogate(*(F.col(c) for c in ("entity", "kind", "same", "attempt", "family")), secret)


def with_new_surnames(entities: DataFrame, secret: str) -> DataFrame:
    """``entities`` with the new surname of each person in ``family``, which is null for everything else.

    Surnames are settled before whole names, so "Mr Roe" and "Mr John Roe" keep one surname.
    """
    last = F.when(F.col("kind") == "person", F.lower(F.substring_index("entity", " ", -1)))
    entities = entities.withColumn("last", last)
    surnames = (entities.where("last IS NOT NULL").select(F.lit("surname").alias("kind"), F.col("last").alias("same"))
                .distinct().withColumn("entity", F.col("same")).withColumn("family", F.lit(None).cast("string")))
    new = surnames.join(distinct_surrogates(surnames, secret), ["kind", "same"]).select(
        F.col("same").alias("last"), _surrogate_of_row(secret).alias("family"))
    return entities.join(new, "last", "left").drop("last")


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text",
                          count: str | None = None) -> DataFrame:
    """``docs`` with every e-mail address, secret, IP address, phone, account, identity and card number
    and titled person in ``text`` replaced by a made-up value of the same type and format.  ``PATTERNS`` says
    what counts as one; names without a title stay.

    One entity has one replacement in all documents, however it is written, and two entities never
    share one.  Whoever lacks ``secret`` cannot tell which value stood there.  Texts without
    entities and null texts stay as they are; all rows and columns are kept.  ``count`` names a
    column for the number of replacements, in place of any such column.

    Entities are looked up once per different text, so copies add nothing to the joins.
    """
    columns = docs.columns
    held = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.md5(text).alias("digest"))
    found = F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0))
    mentions = stored(held.where(F.col("text").rlike(HINT)).select("digest", F.explode(F.array_distinct(found)).alias("entity")).distinct()
                      .withColumn("kind", kind_of(F.col("entity")))
                      .withColumn("same", same_entity(F.col("entity"), F.col("kind"))))
    entities = stored(with_new_surnames(mentions.select("kind", "same", "entity").distinct(), secret))
    named = stored(entities.join(distinct_surrogates(entities, secret), ["kind", "same"]).select(
        "entity", _surrogate_of_row(secret).alias("new")))
    per_text = (mentions.join(named, "entity").groupBy("digest")
                .agg(F.map_from_entries(F.collect_list(F.struct("entity", "new"))).alias("names")))
    pieces = F.split("text", ANY_ENTITY, -1)
    rebuilt = F.array_join(F.zip_with(pieces, found, lambda piece, entity: F.concat(
        piece, F.coalesce(F.element_at("names", entity), F.lit("")))), "")
    new = held.join(per_text, "digest", "left").select(
        "row", F.when(F.col("names").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        F.when(F.col("names").isNull(), 0).otherwise(F.size(found)).cast("bigint").alias("count"))
    kept = [F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns if c != count]
    return new.select(*kept, *([F.col("count").alias(count)] if count else []))


_drawn_keys: dict[str, str] = {}


def session_key(spark: SparkSession) -> str:
    """The secret key named by ``spark.wavelens.surrogateKey``.

    Without that setting each application draws a key of its own, which nobody learns: its surrogates agree with
    each other, but not with those of other runs.
    """
    drawn = _drawn_keys.setdefault(spark.sparkContext.applicationId, secrets.token_hex(32))
    return spark.conf.get("spark.wavelens.surrogateKey", drawn)


def anonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many replacements each has."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, session_key(spark), count="n_replaced")
