"""Replacing personal data in texts with made-up data of the same kind.

Detected entities are e-mail addresses, phone numbers, IPv4 addresses, social
security and card numbers, and names of people: after a title, a usual first name
or an introduction, and later mentions of such a surname in the same text. What is
replaced is the *identity* behind the spelling: a number's digits without its
country code, an address in lower case, each word of a name without its title. It
has one surrogate in the whole corpus, written in the form of each place where it
was found, so "Mr Smith", "Mr. Smith" and "Smith" stay one person.

Surrogates follow from a secret key: digits stay digits, letters keep their case, a
valid card number stays valid, and names keep script and, for first names, gender.
They are checked against each other and against all real identities; where two
would meet, one is drawn again, and gets longer so that free ones never run out.

The whole job is expressions, joins and aggregations of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.storage import written
from marketlake.tables import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Titles tell the gender of the name that follows.
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
# A plus or a bracketed area code marks a phone number in any grouping. Without
# them only usual groupings count: three, three and four digits, three and four
# with a hyphen, or a leading zero. Others could as well be dates or amounts.
_MARKED = (r"(?<![\p{N}+])(?:\+\d{0,3}[ .-]?\(\d{1,5}\)(?:[ ./-]?\d){5,10}|\+\d(?:[ ./-]?(?:\(0\)[ ]?)?\d){6,14}"
           r"|(?:\d{1,3}[ .-]?)?\(\d{2,5}\)(?:[ ./-]?\d){5,10})(?!\d)")
_DATE = r"\d{1,2}[ ./-]\d{1,2}[ ./-](?:19|20)\d{2}(?!\d)"
_GROUPED = (r"(?<![\p{L}\p{N}+_]|\d[.-])(?:(?:\d{1,3}[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|[2-9]\d{2}-\d{4}"
            rf"|(?!{_DATE})(?=0(?:[ ./-]?\d){{6,14}}(?![ ./-]?\d))0\d{{1,5}}(?:[ ./-]\d{{2,8}})+)(?![.-]?\d)")
PHONE = f"(?:{_MARKED}|{_GROUPED})"
# What a surrogate keeps of a phone number: its country code or leading zero.
_COUNTRY = (r"^(?:\+?\d{0,3}[ .-]?(?=\((?!0\)))|(?:\+|00 ?)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
            r"|\d{1,3}[ .-](?=\d{3}[ .-]\d{3}[ .-]\d{4}$)|0)")
IPV4 = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
KINDS = {"email": EMAIL, "ipv4": IPV4, "social": SOCIAL, "phone": PHONE, "card": CARD}
# First names that mark a name without a title, and their gender.
FEMALE_NAMES = ["Alice", "Anna", "Claire", "Elizabeth", "Emma", "Jane", "Jennifer", "Julia", "Karen", "Laura", "Linda", "Lisa", "Maria", "Marie", "Mary",
                "Patricia", "Sarah", "Sophie", "Susan", "Carmen", "Lucía", "Анна", "Елена", "Мария", "Ольга"]
MALE_NAMES = ["Carlos", "Charles", "Daniel", "David", "George", "Hans", "James", "Jean", "John", "Joseph", "José", "Klaus", "Mark", "Michael", "Paul",
              "Peter", "Pierre", "Richard", "Robert", "Thomas", "William", "Алексей", "Дмитрий", "Иван", "Сергей"]
INTRODUCTIONS = ["my name is", "My name is", "signed by", "Signed by", "Sincerely,", "Regards,", "regards,", "Mein Name ist", "mein Name ist",
                 "Je m'appelle", "je m'appelle", "Me llamo", "me llamo", "Меня зовут", "меня зовут"]
_WORD, _START, _END = r"\p{Lu}\p{Ll}+", r"(?<![\p{L}\p{N}-])", r"(?![\p{L}\p{N}-])"
_TITLE = rf"(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? "
# The capital letter is looked for first: few places of a text have one.
NAME = (rf"(?=\p{{Lu}})(?:{_START}(?:{_TITLE}{_WORD}(?: {_WORD})?|(?:{'|'.join(FEMALE_NAMES + MALE_NAMES)}) {_WORD}{_END})"
        rf"|(?<=(?:{'|'.join(INTRODUCTIONS)})\s){_WORD}(?: {_WORD})?)")
ENTITY = "|".join([*KINDS.values(), NAME])

ONSETS = ["b", "d", "f", "g", "k", "l", "m", "n", "p", "r", "s", "t", "v", "z"]
VOWELS = ["a", "e", "i", "o", "u"]
LATIN, CYRILLIC = "abdefgiklmnoprstuvz", "абдефгиклмнопрстувз"


def _kind(value: Column) -> Column:
    out = F.lit("name")
    for kind, pattern in reversed(KINDS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(out)
    return out


def _number(seed: Column, place: Column) -> Column:
    """The 0 to 65535 that the hex digits of ``seed`` hold at a place."""
    return F.conv(F.substring(seed, (place % 16) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def _same_form(value: Column, seed: Column, fixed: Column) -> Column:
    """Every digit and letter after the first ``fixed`` ones drawn anew."""
    def draw(char: Column, place: Column) -> Column:
        n = _number(seed, place)
        return (F.when(place < fixed, char).when(char.rlike("[0-9]"), (n % 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.char(n % 26 + 65)).when(char.rlike(r"\p{L}"), F.char(n % 26 + 97)).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _luhn(number: Column) -> Column:
    """Check sum of a card number: 0 if it is valid."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    weigh = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda total, d: total + d) % 10


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _phone_identity(value: Column) -> Column:
    """Digits of a phone number without country code and leading zeros."""
    own = F.regexp_replace(_digits(F.regexp_replace(F.regexp_replace(value, _COUNTRY, ""), r"\(0\)", "")), "^0+", "")
    return F.when(own == "", _digits(value)).otherwise(own)


def identities(value: Column, kind: Column) -> Column:
    """What an entity stands for, however it is spelt: an array of (identity,
    gender), with an element for each word of a name and one for all else. The
    gender of first names is 1 for female and -1 for male, else null."""
    title = F.regexp_replace(F.regexp_extract(value, f"^{_TITLE}", 0), r"\.? $", "")
    words = F.split(F.regexp_replace(value, f"^{_TITLE}", ""), " ")

    def of_word(word: Column, place: Column) -> Column:
        female = F.when(title != "", title.isin(FEMALE_TITLES)).otherwise(word.isin(FEMALE_NAMES) | (~word.isin(MALE_NAMES) & word.rlike("[aа]$")))
        first = ((F.size(words) > 1) & (place == 0)) | word.isin(FEMALE_NAMES + MALE_NAMES)
        return F.struct(F.lower(word).alias("identity"), F.when(first, F.when(female, 1).otherwise(-1)).alias("gender"))

    one = (F.when(kind == "email", F.lower(value)).when(kind == "phone", _phone_identity(value)).when(kind == "ipv4", value).otherwise(_digits(value)))
    return F.when(kind == "name", F.transform(words, of_word)).otherwise(
        F.array(F.struct(one.alias("identity"), F.lit(None).cast("int").alias("gender"))))


def _name(value: Column, gender: Column, seed: Column, more: int) -> Column:
    """A word for a name, with ``more`` syllables more than usual."""
    letters = [ONSETS, VOWELS, ONSETS, VOWELS, ONSETS, *[VOWELS, ONSETS] * more]
    end = F.when(gender > 0, "a").when(gender <= 0, "o").otherwise("en")
    latin = F.concat(*[_pick(x, _number(seed, F.lit(i))) for i, x in enumerate(letters)], end)
    return F.when(value.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC)).otherwise(latin)


def surrogate(value: Column, kind: Column, gender: Column, key: str, attempt: int) -> Column:
    """The replacement of an identity that a key and the number of earlier
    attempts give. Names and addresses grow with each attempt, phone numbers,
    of which far more are free, with every eighth."""
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    end = F.length(F.regexp_extract(value, r"\.[A-Za-z]+$", 0))
    address = F.concat(F.substring(value, 1, 1), F.lit("x" * attempt), F.substring(value, F.lit(2), F.length(value) - end - 1))
    email = F.concat(_same_form(address, seed, F.lit(0)), F.regexp_extract(value, r"\.[A-Za-z]+$", 0))
    # No zero in front, which would read as part of the dialling code.
    phone = F.concat((_number(seed, F.lit(0)) % 9 + 1).cast("string"), F.substring(_same_form(F.concat(value, F.lit("0" * (attempt // 8))), seed, F.lit(0)), 2, 99))
    ipv4 = F.concat_ws(".", *((_number(seed, F.lit(i)) % 254 + 1).cast("string") for i in range(4)))
    drawn = _same_form(value, seed, F.lit(1))
    last = F.pmod(F.substring(drawn, -1, 1).cast("int") + _luhn(value) - _luhn(drawn), F.lit(10))
    card = F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), last.cast("string"))
    return (F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "ipv4", ipv4).when(kind == "card", card)
            .when(kind == "social", _same_form(value, seed, F.lit(0))).otherwise(_name(value, gender, seed, attempt)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """(identity, kind, surrogate) for distinct identities (identity, kind,
    gender). No surrogate is used twice or equals any identity."""
    left, attempt, done = entities, 0, None
    while True:
        drawn = written(left.withColumn("surrogate", surrogate(F.col("identity"), F.col("kind"), F.col("gender"), key, attempt)), "drawn")
        free = drawn.join(entities.select(F.col("identity").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        taken = written(free.groupBy("surrogate").agg(F.min(F.struct("identity", "kind")).alias("e")).select("e.*", "surrogate"), "surrogates")
        done = taken if done is None else done.union(taken)
        left = written(drawn.drop("surrogate").join(taken, ["identity", "kind"], "left_anti"), "left")
        attempt += 1
        if left.isEmpty():
            return done


def in_form_of(value: Column, kind: Column, old: Column, new: Column) -> Column:
    """``value`` with its identities ``old`` replaced by ``new`` (arrays), in the
    same spelling: title, capitals, separators and country code stay."""
    one, was = F.get(new, F.lit(0)), F.get(old, F.lit(0))
    name = F.concat(F.regexp_extract(value, f"^{_TITLE}", 0), F.array_join(F.transform(new, F.initcap), " "))
    grown = F.length(one) - F.length(was)

    def cased(char: Column, place: Column) -> Column:
        source = F.when(place == 0, 1).when(place > grown, place - grown + 1).otherwise(0)
        return F.when((source > 0) & F.substring(value, source, F.lit(1)).rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    kept = F.length(_digits(value)) - F.length(was)

    def filled(char: Column, place: Column) -> Column:
        number = F.length(_digits(F.substring(value, F.lit(1), place + 1))) - kept
        return F.when(char.rlike("[0-9]") & (number > 0), F.substring(one, number, F.lit(1))).otherwise(char)

    number = F.concat(F.array_join(F.transform(F.split(value, ""), filled), ""), F.substring(one, F.length(was) + 1, F.lit(99)))
    return (F.when(kind == "name", name).when(kind == "ipv4", one).when(kind == "email", F.array_join(F.transform(F.split(one, ""), cased), ""))
            .otherwise(number))


def _pattern(surnames: Column) -> Column:
    """The pattern of all entities and of bare mentions of ``surnames``."""
    return F.concat(F.lit(f"{ENTITY}|{_START}(?:"), F.array_join(surnames, "|"), F.lit(f"){_END}"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs``, all columns, with personal data in ``text``
    replaced. Null and empty texts stay as they are, and equal texts stay
    equal, whatever their other columns."""
    def with_mentions(found: Column) -> Column:
        names = F.filter(found, lambda x: ~x.rlike(r"[\d@]"))
        surnames = F.array_distinct(F.transform(names, lambda x: F.regexp_extract(x, r"\S+$", 0)))
        every = F.when(F.size(names) > 0, F.regexp_extract_all("text", _pattern(surnames), F.lit(0))).otherwise(found)
        return F.struct(every.alias("found"), surnames.alias("surnames"))

    # Through the array, each text is searched once, not for every use of the result.
    once = F.transform(F.array(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))), with_mentions)
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_key"), F.inline(once)).where(F.size("found") > 0)
    found = written(texts.groupBy("text_key").agg(F.first(F.struct("found", "surnames")).alias("t"))
                    .select("text_key", "t.surnames", F.posexplode("t.found").alias("place", "value")), "entities")
    values = written(found.select("value").distinct().withColumn("kind", _kind(F.col("value")))
                     .withColumn("parts", identities(F.col("value"), F.col("kind"))), "kinds")
    parts = values.select("value", "kind", F.posexplode("parts").alias("part", "p")).select("value", "kind", "part", "p.*")
    known = written(parts.groupBy("identity", "kind").agg(F.sum("gender").alias("gender")), "identities")
    new = (parts.join(surrogate_table(known, key), ["identity", "kind"]).groupBy("value", "kind")
           .agg(F.sort_array(F.collect_list(F.struct("part", "identity", "surrogate"))).alias("p"))
           .select("value", in_form_of(F.col("value"), F.col("kind"), F.col("p.identity"), F.col("p.surrogate")).alias("surrogate")))
    replaced = (found.join(new, "value").groupBy("text_key")
                .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("_new"), F.first("surnames").alias("_surnames"))
                .withColumnRenamed("text_key", "_key"))
    between = F.when(F.size("_surnames") > 0, F.split("text", _pattern(F.col("_surnames")), -1)).otherwise(F.split("text", ENTITY, -1))
    text = F.array_join(F.zip_with(between, F.col("_new.surrogate"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (docs.join(replaced, F.xxhash64("text") == F.col("_key"), "left")
            .withColumn("text", F.when(F.col("_new").isNull(), F.col("text")).otherwise(text)).select(*docs.columns))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with surrogates for the personal data in their texts. A
    deployment passes a secret key of its own."""
    return with_surrogates(read_table(spark, root, "documents"), key="surrogates").select("doc_id", "text")
