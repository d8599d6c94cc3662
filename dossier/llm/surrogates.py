"""Personal data replaced by surrogates that look alike.

Each e-mail or IP address, phone, card, account or social security number,
access key and name is replaced by one of the same form, derived from it and a
secret key.  Country codes stay, and check digits are right again.  The same
value gets the same surrogate wherever it occurs, numbers also in another
punctuation, e-mail addresses in another case.

Names are found after a title, an introduction or a common given name.  They are
replaced word by word, so "Mr Smith" stays the namesake of "John Smith", and a
text's names are replaced wherever else they stand in it.  Women's given names
get an ending common among women's, men's one common among men's.

Different values keep different surrogates: where two meet, or one meets a real
value, all but one get another try until none does.  Further tries make longer
surrogates, so there is always a free one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.session import materialize

# What announces a name of any kind.
TITLES = (
    "Mrs Ms Miss Mr Dr Prof Professor Doctor Sir Frau Herr Mme Madame Mlle Monsieur Sra Señora Sr Señor Г-жа Г-н"
).split()
INTRODUCTIONS = ("[Mm]y name is", "[Mm]ein Name ist", "[Ii]ch heiße", "[Jj]e m'appelle", "[Mm]e llamo", "[Мм]еня зовут")
TITLE = rf"(?:(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(INTRODUCTIONS)}) )++"
# Common given names announce a surname.  Names that are also places or everyday words are left out.
WOMEN = (
    "Agnes Alice Amanda Amy Andrea Angela Anita Anja Ann Anna Anne Barbara Birgit Brigitte Carla Carmen Carol Catherine "
    "Christine Claudia Cristina Deborah Diana Donna Elena Elizabeth Ellen Emily Emma Erika Eva Françoise Hannah Heike "
    "Helen Ingrid Isabel Jane Janet Jennifer Jessica Julia Karen Karin Katharina Kathleen Laura Linda Lisa Lucía Margaret "
    "Maria María Marie Martina Mary Michelle Monica Monika Nancy Nathalie Nicole Olivia Pamela Patricia Petra Rachel "
    "Rebecca Renate Sabine Sandra Sarah Silvia Sofía Sophie Susan Susanne Sylvie Teresa Ursula Анна Елена Мария Ольга"
).split()
MEN = (
    "Adam Alain Alexander Andreas Andrew Anthony Antonio Benjamin Bernd Brian Carlos Charles Christian Christopher Daniel "
    "David Diego Dieter Donald Edward Eric Fernando Francisco François Friedrich George Gerhard Günter Hans Heinrich Helmut "
    "Henry Jacques James Jason Javier Jean Jeffrey Jens Joachim Johann John Jonathan Jorge José Joseph Juan Jürgen Karl "
    "Kenneth Kevin Klaus Lars Laurent Luis Manuel Martin Matthew Matthias Michael Michel Miguel Nicolas Olivier Pablo "
    "Patrick Paul Pedro Peter Philippe Pierre Rafael Richard Robert Ronald Ryan Scott Stefan Stephen Steven Thomas Timothy "
    "Uwe Walter Werner William Wolfgang Александр Андрей Владимир Дмитрий Иван Сергей"
).split()
# Runs that cannot turn out shorter ("++") keep the search from trying each word again and again.
WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
SURNAME = rf"(?: (?:\p{{Lu}}\.|van|von|der|den|de|del|la|di|da)){{0,3}} {WORD}"
EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+"
ALONE, ENDED = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
HEX = "[0-9A-Fa-f]{1,4}"
KEY_STARTS = "A[KS]IA|gh[opsru]_|github_pat_|sk-|xox[abprs]-|AIza"
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"  # calling codes
KINDS = {
    "email": EMAIL,
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:])(?=[A-Fa-f:]*+[0-9])(?:(?:{HEX}:){{7}}{HEX}|{HEX}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\p{{L}}\p{{N}}:])",
    # Four numbers after "version" are no address.
    "ip": rf"(?<![\p{{L}}\p{{N}}.])(?<!(?:[Vv]ersion|[Rr]elease|[Vv]er\.) )(?:{OCTET}\.){{3}}{OCTET}(?![\p{{L}}\p{{N}}]|\.\p{{N}})",
    "key": rf"{ALONE}(?:{KEY_STARTS})[A-Za-z0-9_\-]{{16,}}+",
    "iban": rf"{ALONE}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{ENDED}",
    "ssn": r"(?<![\p{L}\p{N}\-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\p{L}\p{N}\-])",
    "phone": r"\+\p{N}{1,3}[ .\-]?\(?\p{N}{2,4}\)?(?:[ .\-]?\p{N}{2,4}){2,4}"
    r"|(?<![\p{L}\p{N}.\-])(?:\([0-9]{3}\) ?|[0-9]{3}[.\-])[0-9]{3}[.\-][0-9]{4}(?![\p{L}\p{N}\-])"
    r"|(?<![\p{L}\p{N}.,/\-])0[1-9][0-9]{1,3}[ /\-][0-9]{6,8}(?![\p{L}\p{N}\-])",
    "card": r"(?<!\p{N})(?:[0-9]{4}(?:[ \-]?[0-9]{4}){3}|3[47][0-9]{2}[ \-]?[0-9]{6}[ \-]?[0-9]{5})(?!\p{N})",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,}+(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}})(?=[\p{{Lu}}ijmм][^ ]*+ )(?:{TITLE}{WORD}(?:{SURNAME})?|(?=\p{{Lu}})(?:{'|'.join(WOMEN + MEN)})(?:-\p{{Lu}}\p{{Ll}}++)?{SURNAME})",
}
# Within a word only a number can start, so the first test spares most places the others.
ENTITY = rf"(?:(?<!\p{{L}})|(?=[+0-9]))(?:{'|'.join(KINDS.values())})"
SAME_FORM = 8  # tries for a number, address or secret before it gets longer
# Characters that may stand for each other: digits, vowels and consonants of one script and case.
ALIKE = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "äöüéèêáíóúàâîôû", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)


def kind_of(value: Column) -> Column:
    """Which kind of entity ``value`` is; a single word of a name is a name."""
    found = F.when(value.rlike(f"^{WORD}$"), "name")
    for kind, pattern in KINDS.items():
        found = found.when(value.rlike(f"^(?:{pattern})$"), kind)
    return found.otherwise("secret")


def identity(value: Column, kind: Column) -> Column:
    """What two spellings of the same entity have in common, and no other entity has."""
    plain = (
        F.when(kind.isin("phone", "card", "ssn"), F.regexp_replace(value, r"\P{N}", ""))
        .when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).when(kind == "key", value).otherwise(F.lower(value))
    )
    return F.concat(kind, F.lit(":"), plain)


def name_words(value: Column) -> Column:
    """The words of a name without what announces it."""
    return F.split(F.regexp_replace(value, f"^{TITLE}", ""), " ")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _is_name(word: Column) -> Column:
    """False for initials and for particles such as "van"."""
    return word.rlike(f"^{WORD}$")


def with_card_digit(number: Column) -> Column:
    """``number`` with the last digit that the Luhn rule asks for."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    parts = F.transform(digits, lambda c, i: F.when(i == 0, 0).when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    total = F.aggregate(parts, F.lit(0), lambda n, d: n + d)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def with_account_digits(country: Column, rest: Column) -> Column:
    """An IBAN of ``country`` whose check digits, the first two of ``rest``, are right (ISO 7064, modulo 97)."""
    account = F.substring(rest, F.lit(3), F.length(rest))
    chars = F.split(F.regexp_replace(F.concat(account, country, F.lit("00")), "[^0-9A-Z]", ""), "")
    values = F.transform(chars, lambda c: F.conv(c, 36, 10).cast("int"))
    remainder = F.aggregate(values, F.lit(0), lambda n, d: (n * F.when(d > 9, 100).otherwise(10) + d) % 97)
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def surrogate(value: Column, kind: Column, key: str, turn: Column) -> Column:
    """The replacement of one entity, or of one word of a name; ``turn`` counts the tries before it."""
    given = F.struct(turn.alias("turn"), F.concat_ws("|", F.lit(key), identity(value, kind), turn.cast("string")).alias("seed"))
    return _let(given, lambda g: _seeded(value, kind, g["turn"], g["seed"]))


def _seeded(value: Column, kind: Column, turn: Column, seed: Column) -> Column:
    # Two hexadecimal digits decide about each character, more are derived for long values.
    stream = lambda at: F.conv(F.substring(F.sha2(F.concat(seed, F.floor(at / 32).cast("string")), 256), (at % 32 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")
    kept = F.lit("")
    for of, start in (("phone", COUNTRY), ("iban", "[A-Z]{2}"), ("key", f"(?:{KEY_STARTS})")):
        kept = F.when(kind == of, F.regexp_extract(value, f"^{start}", 0)).otherwise(kept)
    shown = F.when(kind == "email", F.substring_index(value, "@", 1)).otherwise(F.substring(value, F.length(kept) + 1, F.length(value)))

    def swap(char: Column, at: Column, text: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(text, F.lit(1), at.cast("int")), r"[^\p{L}\p{N}]", ""))
        out = None
        for group in ALIKE:
            pool = F.lit(group)
            if group in ("aeiou", "bcdfghjklmnpqrstvwxyz"):
                pool = F.when(kind.isin("secret", "ipv6"), "abcdef").otherwise(group)
            elif group in ("AEIOU", "BCDFGHJKLMNPQRSTVWXYZ"):
                pool = F.when(kind == "ipv6", "ABCDEF").otherwise(group)
            new = F.substring(pool, (stream(place) % F.length(pool) + 1).cast("int"), F.lit(1))
            test = F.instr(F.lit(group), char) > 0
            out = F.when(test, new) if out is None else out.when(test, new)
        return out.otherwise(char)

    body = F.transform(F.array(shown), lambda t: F.array_join(F.transform(F.split(t, ""), lambda c, i: swap(c, i, t)), ""))[0]
    octets = F.concat_ws(".", *[(stream(F.lit(k)) % 223 + 1).cast("string") for k in range(4)])
    # What further tries add.
    more = F.sha2(F.concat(seed, F.lit("more")), 256)
    letters = F.when(value.rlike(r"\p{IsCyrillic}$"), F.translate(more, "0123456789abcdef", "бвгдклмнпрстаеио")).otherwise(
        F.translate(more, "0123456789abcdef", "bcdfglmnprstaeio")
    )
    digits = F.translate(more, "abcdef", "012345")
    late = F.substring(digits, F.lit(1), F.greatest(turn - SAME_FORM, F.lit(0)))
    # A last "a" or "o" often tells a woman's name from a man's.
    given, cyrillic = F.substring_index(value, "-", 1), value.rlike(r"\p{IsCyrillic}$")
    last = lambda b: (
        F.when(given.isin(WOMEN), F.when(cyrillic, "а").otherwise("a"))
        .when(given.isin(MEN) & value.rlike("[aeiouyéаеиоу]$"), F.when(cyrillic, "о").otherwise("o"))
        .otherwise(F.substring(F.when(value.rlike("[aoа]$"), value).otherwise(b), -1, 1))
    )
    named = lambda b: F.concat(F.substring(b, F.lit(1), F.length(b) - 1), F.substring(letters, F.lit(1), turn), last(b))
    domain = F.concat(F.lit("@mail"), (stream(F.lit(63)) % 10).cast("string"), F.substring(digits, F.lit(1), turn), F.lit(".example.org"))
    return _let(body, lambda b: (
        F.when(kind == "email", F.concat(b, domain)).when(kind == "name", named(b))
        .when(kind == "ip", F.concat(octets, F.when(late != "", F.concat(F.lit("."), late)).otherwise("")))
        .when(kind == "card", F.concat(with_card_digit(b), late))
        .when(kind == "iban", F.concat(with_account_digits(kept, b), late))
        .otherwise(F.concat(kept, b, late))
    ))


def _retries(found: DataFrame, key: str) -> DataFrame:
    """(identity, turn) of the entities whose first surrogate was taken."""
    state = materialize(
        found.groupBy("identity", "kind").agg(F.min("value").alias("value")).withColumn("turn", F.lit(0)), "entities"
    )
    while True:
        tried = state.withColumn("new", identity(surrogate(F.col("value"), F.col("kind"), key, F.col("turn")), F.col("kind")))
        owner = tried.groupBy("new").agg(F.min(F.struct("turn", "identity")).alias("owner"))
        real = state.select(F.col("identity").alias("new"), F.lit(True).alias("real"))
        judged = tried.join(owner, "new").join(real, "new", "left")
        again = F.coalesce("real", F.lit(False)) | (F.col("owner.identity") != F.col("identity"))
        state = materialize(judged.select("identity", "kind", "value", "turn", again.alias("again")), "surrogates")
        if state.filter("again").isEmpty():
            return state.filter("turn > 0").select("identity", "turn")
        state = state.select("identity", "kind", "value", (F.col("turn") + F.col("again").cast("int")).alias("turn"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, text, entities, kinds): the text with surrogates, how many and of which kinds.

    Null stays null.  A text without personal data stays as it is.  Ids may be
    null or repeat: each row is treated by itself.  Whoever has ``key`` can link a
    value to its surrogate.
    """
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    entities = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    words = F.when(F.col("kind") == "name", name_words(F.col("value"))).otherwise(F.array("value"))
    found = texts.select(id_col, F.explode(entities).alias("value")).withColumn("kind", kind_of(F.col("value")))
    found = found.select(id_col, "kind", F.explode(words).alias("value")).filter((F.col("kind") != "name") | _is_name(F.col("value")))
    found = materialize(found.withColumn("identity", identity(F.col("value"), F.col("kind"))), "occurrences")
    retries = _retries(found, key)
    marked = found.join(retries, "identity").groupBy(F.col(id_col).alias("of")).agg(
        F.map_from_entries(F.collect_set(F.struct("identity", "turn"))).alias("turns")
    )
    marked = materialize(marked, "retried")
    if marked.isEmpty():
        texts = texts.withColumn("turns", F.lit(None).cast("map<string,int>"))
    else:
        texts = texts.join(marked, F.col(id_col).eqNullSafe(F.col("of")), "left").drop("of")

    def new(value: Column, kind: Column) -> Column:
        turn = F.coalesce(F.get(F.array(F.col("turns")[identity(value, kind)]), F.lit(0)), F.lit(0))
        return surrogate(value, kind, key, turn)

    texts = texts.withColumn("values", F.transform(entities, lambda v: F.struct(v.alias("value"), kind_of(v).alias("kind"))))
    titled = F.filter("values", lambda v: v["kind"] == "name")
    texts = texts.withColumn("names", F.sort_array(F.array_distinct(F.filter(
        F.flatten(F.transform(titled, lambda v: name_words(v["value"]))), _is_name
    )), asc=False))  # "Jean-Pierre" before "Jean"
    texts = texts.withColumn("aliases", F.transform("names", lambda n: new(n, F.lit("name"))))
    alias = lambda n: F.coalesce(F.get("aliases", (F.array_position("names", n) - 1).cast("int")), n)
    news = F.transform("values", lambda v: F.when(
        v["kind"] == "name",
        F.concat(F.regexp_extract(v["value"], f"^{TITLE}", 0), F.array_join(F.transform(name_words(v["value"]), alias), " ")),
    ).otherwise(new(v["value"], v["kind"])))

    # No surrogate is a real name, so one name after the other can be replaced.
    rename = lambda part: F.aggregate(F.arrays_zip("names", "aliases"), part, lambda t, n: F.regexp_replace(
        t, F.concat(F.lit(r"(?<!\p{L})"), n["names"], F.lit(r"(?!\p{L})")), n["aliases"]
    ))
    named = F.size("names") > 0
    one = F.concat(F.lit("(?:"), F.array_join("names", "|"), F.lit(r")(?!\p{L})"))
    mention = F.concat(F.lit(r"(?<!\p{L})"), one, F.lit("(?: "), one, F.lit(")*"))
    texts = texts.withColumn("between", F.when(F.size("values") > 0, F.split("text", ENTITY, -1)))
    mentions = F.when(named, F.aggregate("between", F.lit(0), lambda n, part: n + F.regexp_count(part, mention))).otherwise(0)
    between = F.when(named, F.transform("between", rename)).otherwise(F.col("between"))
    whole = F.array_join(F.flatten(F.zip_with(between, news, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return texts.select(
        id_col,
        F.when(F.size("values") > 0, whole).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size("values") + mentions, F.lit(0)).alias("entities"),
        F.array_sort(F.array_distinct(F.transform("values", lambda v: v["kind"]))).alias("kinds"),
    )
