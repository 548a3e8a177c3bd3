"""Replacement of personal data and secrets by consistent surrogates.

Detected values are replaced by made-up ones of the same kind and format: digits stay digits
and letters stay letters of the same case, addresses go to reserved ranges and domains, and
names keep their title, gender and script. Surrogates come from a keyed digest, so the same
value gets the same surrogate in every document, and without the key nobody can tell which
value it stands for. Distinct values get distinct surrogates, and no surrogate is a value
that occurs in the texts: where the check finds a clash, one side is drawn again.

Names are put together from parts. Each distinct last name has one surrogate, whatever title
and first name stand before it, so short and full forms still agree. First names are distinct
among people of one last name. Both get longer with each new draw, so there are always enough.

Names are found by their titles. Where a document names somebody with a title, it also loses
the other mentions of the full and of the last name.

Values are replaced through a table of distinct values, which Spark pre-aggregates, so one
value in a third of all documents is a single row. Everything is a DataFrame expression.
Defined results: NULL and empty texts stay as they are; all rows and other columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmart.llm.components import saved

#: Patterns of values to replace, by kind. The first kind that fits counts.
KINDS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\b(?:(?:AKIA|ASIA)[0-9A-Z]{16}|(?:sk|ghp|gho|xoxb|glpat)[-_][0-9A-Za-z_-]{16,}|(?=[A-Fa-f]{0,40}[0-9])[0-9A-Fa-f]{32,})\b",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
    "number": r"(?<![\d.])(?:\d{4}[ -]?){3}\d{4}(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": r"\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа|Κύριος|Κυρία)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
ANY_KIND = "|".join(f"(?:{pattern})" for pattern in KINDS.values())

#: Titles of women; all other titles are those of men.
FEMALE = r"^(?:Mrs|Ms|Frau|Madame|Señora|Госпожа|Κυρία)"
FIRST_NAMES = {
    ("latin", "female"): ["Alda", "Berta", "Clara", "Dora", "Edna", "Frida", "Gerda", "Hilda", "Irma", "Jana", "Karla", "Lena", "Mara", "Nora", "Olga", "Petra"],
    ("latin", "male"): ["Adam", "Bruno", "Carl", "David", "Emil", "Franz", "Georg", "Hugo", "Ivan", "Jonas", "Karl", "Leo", "Max", "Nils", "Otto", "Paul"],
    ("cyrillic", "female"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Инна", "Клара", "Лидия", "Мария", "Нина", "Ольга", "Раиса", "София", "Тамара", "Юлия"],
    ("greek", "female"): ["Αθηνά", "Βασιλική", "Δήμητρα", "Ελένη", "Ζωή", "Θάλεια", "Ιωάννα", "Κατερίνα", "Λυδία", "Μαρία", "Νίκη", "Ξένια", "Ουρανία", "Παναγιώτα", "Σοφία", "Χριστίνα"],
    ("greek", "male"): ["Αλέξης", "Βασίλης", "Γιώργος", "Δημήτρης", "Ευάγγελος", "Ηλίας", "Θανάσης", "Ιάσονας", "Κώστας", "Λάμπρος", "Μιχάλης", "Νίκος", "Πέτρος", "Σπύρος", "Τάσος", "Φώτης"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Захар", "Иван", "Кирилл", "Леонид", "Максим", "Никита", "Олег", "Павел", "Роман", "Степан"],
}
SYLLABLES = {
    "latin": ["bal", "den", "fer", "gol", "hom", "kas", "lin", "mer", "nor", "pel", "rus", "sam", "tor", "vel", "wen", "zim"],
    "cyrillic": ["бал", "ден", "фер", "гол", "хом", "кас", "лин", "мер", "нор", "пел", "рус", "сам", "тор", "вел", "вен", "зим"],
    "greek": ["μπαλ", "ντεν", "φερ", "γκολ", "χομ", "κασ", "λιν", "μερ", "νορ", "πελ", "ρουσ", "σαμ", "τορ", "βελ", "γουεν", "ζιμ"],
}


#: Attempts that keep to a value's format.
IN_FORMAT = 8


def _digits(digest: Column, at: Column | int, base: int) -> Column:
    """A number below `base` (256 at most) from two characters of a hex digest."""
    place = F.pmod(at if isinstance(at, Column) else F.lit(at), F.lit(63)) * 2 + 1
    return F.pmod(F.conv(F.substr(digest, place, F.lit(2)), 16, 10).cast("int"), F.lit(base)).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.array(*map(F.lit, values))[number]


def _reshaped(text: Column, digest: Column) -> Column:
    """Every ASCII letter and digit replaced by another of its sort."""
    letters = "abcdefghijklmnopqrstuvwxyz"

    def other(char: Column, i: Column) -> Column:
        return (
            F.when(char.rlike("[0-9]"), _digits(digest, i, 10).cast("string"))
            .when(char.rlike("[a-z]"), F.substr(F.lit(letters), _digits(digest, i, 26) + 1, F.lit(1)))
            .when(char.rlike("[A-Z]"), F.substr(F.lit(letters.upper()), _digits(digest, i, 26) + 1, F.lit(1)))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """A made-up value of any kind but names, drawn with the key and the number of the attempt.

    The first attempts keep to the value's format. Later ones get longer, because a large
    corpus may hold more values than the format has room for.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    number = lambda i, n: _digits(digest, i, n)
    email = F.concat(_reshaped(F.regexp_extract(value, "^[^@]+", 0), digest), F.substr(digest, F.lit(1), F.lit(4)), F.lit("@example.org"))
    # Private addresses, and then the larger range that was never given out.
    network = F.lit("10") if attempt < IN_FORMAT // 2 else (240 + number(3, 16)).cast("string")
    address = F.concat_ws(".", network, number(0, 256), number(1, 256), number(2, 256))
    phone = F.concat(F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-]))?", 0), _reshaped(F.regexp_replace(value, r"^\+\d{1,3}(?=[ .(-])", ""), digest))
    # Hardly any real number has 555 before its last four digits.
    phone = F.regexp_replace(phone, r"\d{3}(-\d{4})$", "555$1")
    made_up = F.when(kind == "email", email).when(kind == "ip", address).when(kind == "phone", phone).otherwise(_reshaped(value, digest))
    return F.concat(made_up, *(number(40 + i, 10).cast("string") for i in range(attempt - IN_FORMAT + 1)))


def _by_script(name: Column, made_up: Callable[[str], Column]) -> Column:
    return F.when(name.rlike(r"\p{IsCyrillic}"), made_up("cyrillic")).when(name.rlike(r"\p{IsGreek}"), made_up("greek")).otherwise(made_up("latin"))


def _syllables(script: str, digest: Column, n: int) -> Column:
    return F.concat(F.lit(""), *(_pick(SYLLABLES[script], _digits(digest, i, 16)) for i in range(n)))


def _last_name(name: Column, key: str, attempt: int) -> Column:
    """A made-up last name in the script of `name`; each attempt has 16 times as many."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), name, F.lit(str(attempt))), 512)
    return _by_script(name, lambda script: F.initcap(_syllables(script, digest, 4 + attempt)))


def _first_name(person: Column, key: str, attempt: int) -> Column:
    """`person` (gender, first and last name) with a made-up first name, longer with each attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), person, F.lit(str(attempt))), 512)
    gender, first, last = (F.split(person, " ")[i] for i in range(3))

    def name(script: str) -> Column:
        known = F.when(gender == "female", _pick(FIRST_NAMES[script, "female"], _digits(digest, 60, 16))).otherwise(_pick(FIRST_NAMES[script, "male"], _digits(digest, 60, 16)))
        return F.initcap(F.concat(_syllables(script, digest, attempt), known))

    return F.concat_ws(" ", gender, _by_script(first, name), last)


def _assigned(values: DataFrame, draw: Callable[[int], Column]) -> DataFrame:
    """(surrogate, value) for distinct values; surrogates are distinct and never a value.

    `draw` gives the surrogate of the columns of `values` for the number of an attempt.
    """
    drawn, waiting, attempt = None, values, 0
    while True:
        new = waiting.withColumn("surrogate", draw(attempt))
        taken = values.select(F.col("value").alias("surrogate"))
        taken = taken if drawn is None else taken.unionAll(drawn.select("surrogate"))
        free = new.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("value").alias("value"))
        drawn = free if drawn is None else drawn.select("surrogate", "value").unionAll(free)
        drawn = saved(drawn)
        waiting = saved(waiting.join(drawn, "value", "left_anti"))
        if waiting.isEmpty():
            return drawn.select("surrogate", "value")
        attempt += 1


def _name_surrogates(names: DataFrame, key: str) -> DataFrame:
    """(surrogate, value) for distinct names with a title."""
    words = F.split("value", " ")
    gender = F.when(F.col("value").rlike(FEMALE), "female").otherwise("male")
    person = F.when(F.size(words) > 2, F.concat_ws(" ", gender, words[1], words[2]))
    names = names.select("value", words[0].alias("title"), F.element_at(words, -1).alias("last"), person.alias("person"))
    lasts = _assigned(saved(names.select(F.col("last").alias("value")).distinct()), lambda attempt: _last_name(F.col("value"), key, attempt))
    people = names.where("person IS NOT NULL").select(F.col("person").alias("value")).distinct()
    people = _assigned(saved(people), lambda attempt: _first_name(F.col("value"), key, attempt))
    names = names.join(lasts.select(F.col("value").alias("last"), F.col("surrogate").alias("new_last")), "last")
    names = names.join(people.select(F.col("value").alias("person"), F.split("surrogate", " ")[1].alias("new_first")), "person", "left")
    return names.select(F.concat_ws(" ", "title", "new_first", "new_last").alias("surrogate"), "value")


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(surrogate, value) for distinct values; surrogates are distinct and never a value."""
    kind = F.coalesce(*(F.when(F.col("value").rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in KINDS.items()), F.lit("number"))
    values = saved(values.select("value").distinct().withColumn("kind", kind))
    others = _assigned(values.where("kind <> 'name'"), lambda attempt: _surrogate(F.col("value"), F.col("kind"), key, attempt))
    return others.unionByName(_name_surrogates(values.where("kind = 'name'"), key))


def _other_mentions(pairs: DataFrame) -> DataFrame:
    """`pairs` with the full and last names of people who are named with a title.

    Adds `mention`: the value as it stands between other words, NULL for values found by pattern.
    """
    # What follows the title, and what follows the last space.
    names = [F.struct(*(F.regexp_replace(c, before, "").alias(c) for c in ("value", "surrogate"))) for before in ("^[^ ]+ ", "^.* ")]
    people = pairs.where(F.col("value").rlike(f"^{KINDS['name']}$")).withColumn("_name", F.explode(F.array(*names)))
    people = people.select("_doc_id", "_content", "_name.*").withColumn("mention", F.concat(F.lit(r"\Q"), "value", F.lit(r"\E")))
    return pairs.withColumn("mention", F.lit(None).cast("string")).unionByName(people)


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """All rows and columns of `docs` with surrogates in `text`, and n_replaced.

    Takes doc_id and text. `key` is a secret; the same key gives the same surrogates.
    """
    text = [F.col("doc_id").alias("_doc_id"), F.xxhash64("text").alias("_content")]
    found = docs.select(*text, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY_KIND), F.lit(0)))).alias("value")).distinct()
    found = saved(found)
    pairs = _other_mentions(found.join(draw_surrogates(found, key), "value"))
    pairs = pairs.groupBy("_doc_id", "_content", "value").agg(F.min("surrogate").alias("surrogate"), F.min("mention").alias("mention"))
    # Longer names first, so that a full name is not taken for a last name.
    mentions = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.length("mention"), "mention")), asc=False), lambda m: m["mention"]), "|")
    pairs = pairs.groupBy("_doc_id", "_content").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_new"), mentions.alias("_mentions"))
    joined = docs.join(pairs, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_content")), "left")
    named = F.concat(F.lit(rf"{ANY_KIND}|(?<![\p{{L}}\p{{N}}])(?:"), "_mentions", F.lit(r")(?![\p{L}\p{N}])"))
    split = lambda pattern: (F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", pattern, -1))
    old, between = (F.when(F.col("_mentions") != "", with_names).otherwise(plain) for with_names, plain in zip(split(named), split(F.lit(ANY_KIND)), strict=True))
    joined = joined.withColumns({"_old": F.when(F.col("_new").isNotNull(), old), "_between": F.when(F.col("_new").isNotNull(), between)})
    parts = F.zip_with("_between", "_old", lambda a, b: F.concat(a, F.coalesce(F.element_at("_new", b), b, F.lit(""))))
    replaced = F.when(F.col("_new").isNull(), F.col("text")).otherwise(F.array_join(parts, ""))
    others = [F.col(c) for c in docs.columns if c != "text"]
    return joined.select(*others, replaced.alias("text"), F.coalesce(F.size("_old"), F.lit(0)).alias("n_replaced"))
