"""Personal data: detected entities are replaced by surrogates of the same kind and format.

Surrogates depend on a secret key and the entity alone, so an entity has the same surrogate in every
document and texts need not be shuffled. Digits of phone numbers, card numbers and
addresses go through a keyed permutation of all numbers of their length, so two entities never share
a surrogate. Mail addresses and names are drawn from a keyed hash with trillions of values; the few that
still draw the same one are looked up over all documents and told apart by further syllables.

A surrogate keeps what a reader or a parser relies on: separators and country code of a phone number,
upper case, the number of words of a name, its script, and the gender that its title tells. Each word of
a name has a surrogate of its own, so 'Mr. Smith' stays related to 'Mr. John Smith'. Names are found by
their titles; other mentions of their words in the same document are replaced too, also where such a
word means something else. Only DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.sources.tables import read_table

#: Session setting with the secret key of the surrogates.
KEY_SETTING = "spark.rankmart.surrogateKey"

_WORD = r"\p{L}\p{N}_"
#: Titles by the gender they tell; a title without its full stop has to be spelled out.
_HIS, _HER = r"Mr\.|Herr|Señor|Sr\.|Monsieur|господин|г-н", r"Mrs\.|Ms\.|Miss|Frau|Señora|Sra\.|Madame|Mme|госпожа|г-жа"
#: Further titles behind the first one.
_MORE = (
    r"(?:Dra?|Profa?|Dipl|Ing|Mag|Lic|med|jur|phil|rer|nat|pol|Hon|Rev|Capt|Col|Gen|Lt|Sgt)\."
    r"|(?:Do[ck]tor|Profess?or)(?:a|in)?(?!\p{L})|Docteur|Professeur|доктор|профессор|д-р"
)
_TITLE = rf"(?:{_HIS}|{_HER})(?:[\x20-]?(?:{_MORE}))*+(?:\x20|(?<=\.))"
#: A word of a name, such as McDonald or O'Neil, but without the 's of a genitive; after a hyphen also a small one.
_CAPITAL = r"\p{Lu}(?:(?<=[DLMNO])['’](?=\p{L}{2}))?[\p{L}\p{M}]*+(?:['’]\p{Lu}[\p{L}\p{M}]*+)*+"
_SMALL = r"\p{Ll}[\p{L}\p{M}]*+"
_PART = rf"(?<![\p{{L}}\p{{M}}]){_CAPITAL}|(?<=\p{{L}}-){_SMALL}"
#: What stands between the words of a name and stays: 'van der', "d'", 'al-'.
_LINK = r"(?:(?:v[oa]n|de|del|di|da|do|dos|das|du|des|bin|ibn|ter|ten|af|av|y)(?:\x20(?:der|den|dem|het|la|las|los|le))?\x20|[dl]['’]|[ae]l-)"
_FULL = rf"(?:\p{{Lu}}\.[\x20-]?(?=\p{{Lu}}|{_LINK}))*+{_LINK}*+{_CAPITAL}(?:-(?:{_LINK}?{_CAPITAL}|{_SMALL}))*+"
_ADDRESS = rf"(?<![{_WORD}.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){{3}}(?![{_WORD}]|\.\d)"
_CARD = rf"(?<![{_WORD}])(?:\d{{13,19}}|\d{{4}}(?:[\x20-]\d{{4}}){{3}})(?![{_WORD}])"
#: A plus sign and a country code.
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What may stand between two digits of a phone number, unless a card number or address begins there.
_GAP = rf"(?!\x20(?:{_CARD}|{_ADDRESS}))\)?(?:\x20?[/-]\x20?|[\x20\u00A0.])?\(?"
_PHONES = [
    # With a country code; where all numbers of a country are of one length, no further digits belong to them.
    rf"\+3[34](?:\x20?\(0\))?(?:{_GAP}\d){{9}}(?!\d)",
    rf"\+(?:1|7|44)(?:\x20?\(0\))?(?:{_GAP}\d){{10}}(?!\d)",
    rf"(?:\+|00)[1-9](?:{_GAP}\d){{7,16}}",
    # National ones: French pairs, area codes with a zero, Spanish groups. Dates and amounts have other forms.
    r"0[1-9](?:(?:[\x20\u00A0]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
    rf"\(?0[1-9]\d(?:(?!\.){_GAP}\d){{6,9}}",
    r"[6-9]\d\d(?:(?:[\x20\u00A0-]\d{3}){2}|(?:[\x20\u00A0-]\d\d){3})",
    # Without separators; ten digits with a leading 1 are a time stamp.
    r"1?[2-9]\d{9}|[6-9]\d{8}",
]
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": _ADDRESS,
    "card": _CARD,
    "phone": rf"(?<![{_WORD}+])(?:\+\d{{1,3}}[\x20.-]?)?(?:\(\d{{3}}\)\x20?|\d{{3}}[\x20.-])\d{{3}}[\x20.-]\d{{4}}(?![{_WORD}])"
    rf"|(?<![{_WORD}+]|\d[.,])(?:{'|'.join(_PHONES)})(?![{_WORD}]|[.,]\d)",
    "name": rf"(?<![{_WORD}]){_TITLE}{_FULL}(?:\x20(?!(?:{_HIS}|{_HER}|Jr|Sr|II+|IV)(?!\p{{L}})){_FULL})*+",
}
_ANY = "|".join(PATTERNS.values())

#: The 128 syllables of surrogate names, and how their letters are written in Cyrillic. A word can be
#: split into them in one way only, so words of different syllables differ.
_SYLLABLES = [a + b for a in "bcdfghklmnprstvz" for b in ("a", "e", "i", "o", "u", "an", "el", "or")]
_LATIN, _CYRILLIC = "abcdefghiklmnoprstuvz", "абцдефгхиклмнопрстувз"
#: Syllables drawn for a word of a name: 2**42 words.
DRAWN = 6
#: Capital letters by alphabet, for initials.
_CAPITALS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŁŚŠŽ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"]


def _draw(key: str, *parts: Column | str) -> Column:
    """60 keyed pseudo-random bits of the parts, as a long."""
    text = F.concat_ws("\x1f", F.lit(key), *(F.lit(p) if isinstance(p, str) else p for p in parts))
    return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def _shuffle_pair(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> tuple[Column, Column]:
    """A keyed permutation of all pairs (left, right) below the two sizes: each half in turn is
    shifted by an amount that depends on the other one."""
    for turn in "12":
        left = (left + _draw(key, kind, turn, "left", right.cast("string"))) % left_size
        right = (right + _draw(key, kind, turn, "right", left.cast("string"))) % right_size
    return left, right


def _step(values: list[Column], then: Callable[..., Column]) -> Column:
    """Evaluate values once and hand them on, as a lambda over a one-element array."""
    packed = F.array(F.struct(*(v.alias(f"v{n}") for n, v in enumerate(values))))
    return F.get(F.transform(packed, lambda x: then(*(x[f"v{n}"] for n in range(len(values))))), F.lit(0))


def _digits(key: str, kind: str, entity: Column) -> Column:
    """The entity with other digits in the places of its digits."""
    plain = F.regexp_replace(entity, r"\D", "")
    size = F.length(plain)
    half = F.floor(size / 2).cast("int")

    def fill(left: Column, right: Column, a: Column, b: Column) -> Column:
        left, right = _shuffle_pair(key, kind, left, right, F.pow(F.lit(10.0), a).cast("long"), F.pow(F.lit(10.0), b).cast("long"))
        return F.concat(F.lpad(left.cast("string"), a, "0"), F.lpad(right.cast("string"), b, "0"))

    other = _step([F.substring(plain, F.lit(1), size - half).cast("long"), F.substring(plain, size - half + 1, half).cast("long"), size - half, half], fill)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def place(other: Column) -> Column:
        def add(done: Column, sign: Column) -> Column:
            digit = sign.rlike(r"\d")
            return F.struct(
                F.concat(done["text"], F.when(digit, F.substring(other, done["used"] + 1, F.lit(1))).otherwise(sign)).alias("text"),
                (done["used"] + digit.cast("int")).alias("used"),
            )

        return F.aggregate(F.split(entity, ""), start, add, lambda x: x["text"])

    return _step([other], place)


def _address(key: str, entity: Column) -> Column:
    octets = F.transform(F.split(entity, r"\."), lambda x: x.cast("long"))

    def write(left: Column, right: Column) -> Column:
        return F.concat_ws(".", *(x.cast("int").cast("string") for x in (F.floor(left / 256), left % 256, F.floor(right / 256), right % 256)))

    def change(o: Column) -> Column:
        pair = _shuffle_pair(key, "address", F.get(o, F.lit(0)) * 256 + F.get(o, F.lit(1)), F.get(o, F.lit(2)) * 256 + F.get(o, F.lit(3)), F.lit(65536), F.lit(65536))
        return _step([*pair], write)

    return _step([octets], change)


def _word(seed: Column, syllables: int) -> Column:
    """A pronounceable word, of which each syllable takes seven bits of ``seed``."""
    table = F.array(*map(F.lit, _SYLLABLES))
    return F.concat(*(F.get(table, F.shiftright(seed, 7 * n).bitwiseAND(F.lit(127)).cast("int")) for n in range(syllables)))


def _names(entity: Column) -> Column:
    """A name without its titles."""
    return F.regexp_replace(entity, f"^{_TITLE}", "")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _filled(text: Column, pattern: str, others: Column) -> Column:
    """The text with the others in the places of its matches."""
    return F.array_join(F.zip_with(F.split(text, pattern, -1), others, lambda gap, x: F.concat(gap, F.coalesce(x, F.lit("")))), "")


def _identities(entity: Column) -> Column:
    """What the surrogate of a mail address or name is drawn from: the address, or each word longer than an initial."""
    words = F.transform(_matches(_names(entity), _PART), F.lower)
    return F.when(entity.contains("@"), F.array(F.lower(entity))).otherwise(F.filter(words, lambda w: F.length(w) > 1))


def _drawn(key: str, identity: Column) -> Column:
    """The drawn words of a mail address, or the drawn word of a word of a name."""
    mail = F.concat(_word(_draw(key, "mail", "1", identity), DRAWN), F.lit("."), _word(_draw(key, "mail", "2", identity), DRAWN))
    return F.when(identity.contains("@"), mail).otherwise(_word(_draw(key, "name", "1", identity), DRAWN))


def _own(key: str, identity: Column, places: Column | None) -> Column:
    """The drawn words, with two more syllables for an identity that ``places`` lists."""
    if places is None:
        return _drawn(key, identity)
    return F.concat(_drawn(key, identity), F.coalesce(_word(F.try_element_at(places, identity), 2), F.lit("")))


def _mail(key: str, entity: Column, places: Column | None) -> Column:
    """Another address at a domain that is reserved for examples."""
    out = F.concat(_own(key, F.lower(entity), places), F.lit("@example.com"))
    return F.when((entity == F.upper(entity)) & (entity != F.lower(entity)), F.upper(out)).otherwise(out)


def _initial(key: str, letter: Column) -> Column:
    """Another letter of the same alphabet."""
    seed = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    turns = [1 + seed % (len(x) - 1) for x in _CAPITALS]
    return F.translate(letter, "".join(_CAPITALS), "".join(x[n:] + x[:n] for x, n in zip(_CAPITALS, turns)))


def _in_case_of(word: Column, other: Column) -> Column:
    """The other word with capitals as in ``word``."""
    upper = (F.length(word) > 1) & (word == F.upper(word))
    return F.when(upper, F.upper(other)).when(word.rlike(r"^\p{Lu}"), F.initcap(other)).otherwise(other)


def _parts(key: str, entity: Column, places: Column | None) -> Column:
    """The words of a name, each with its surrogate in the same script. A first name has a further
    syllable that tells the gender."""
    names, ending = _names(entity), F.when(entity.rlike(f"^(?:{_HER})"), "na").otherwise("ro")
    first = names.rlike(r"^\p{Lu}[^\x20.]*\x20")

    def change(word: Column, at: Column) -> Column:
        latin = F.concat(_own(key, F.lower(word), places), F.when((at == 0) & first, ending).otherwise(F.lit("")))
        other = F.when(word.rlike(r"\p{IsCyrillic}"), F.translate(latin, _LATIN, _CYRILLIC)).otherwise(latin)
        return F.struct(word.alias("word"), F.when(F.length(word) == 1, _initial(key, word)).otherwise(other).alias("other"))

    return F.transform(_matches(names, _PART), change)


def _name(key: str, entity: Column, places: Column | None) -> Column:
    """The titles, then as many other names as there were."""
    others = F.transform(_parts(key, entity, places), lambda p: _in_case_of(p["word"], p["other"]))
    return F.concat(F.regexp_extract(entity, f"^{_TITLE}", 0), _filled(_names(entity), _PART, others))


def _mentions(text: Column, parts: Column) -> Column:
    """The text with surrogates for the given words of names."""

    def change(word: Column) -> Column:
        same = F.get(F.filter(parts, lambda p: F.lower(p["word"]) == F.lower(word)), F.lit(0))
        return F.coalesce(_in_case_of(word, same["other"]), word)

    return _filled(text, _PART, F.transform(_matches(text, _PART), change))


def kind_of(entity: Column) -> Column:
    """Which kind a detected entity is."""
    return (
        F.when(entity.contains("@"), "mail").when(entity.rlike(r"^\p{L}"), "name").when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
        .when(entity.rlike(f"^(?:{PATTERNS['card']})$"), "card").otherwise("phone")
    )


def surrogate(entity: Column, key: str, places: Column | None = None) -> Column:
    """The keyed surrogate of a detected entity; ``places`` comes from :func:`shared_draws`."""
    code = F.regexp_extract(entity, f"^(?:{_COUNTRY})?", 0)
    phone = F.concat(code, _digits(key, "phone", F.substring(entity, F.length(code) + 1, F.length(entity))))
    kind = kind_of(entity)
    return (
        F.when(kind == "mail", _mail(key, entity, places)).when(kind == "name", _name(key, entity, places)).when(kind == "address", _address(key, entity))
        .when(kind == "card", _digits(key, "card", entity)).otherwise(phone)
    )


def entities(text: Column) -> Column:
    """All entities of a text in order; the quick first test spares most texts the full patterns."""
    return F.when(text.rlike(rf"[0-9@]|{_HIS}|{_HER}"), _matches(text, _ANY))


def shared_draws(docs: DataFrame, key: str) -> Column | None:
    """A map from each mail address or word of a name whose drawn words an earlier one has too to its
    place among them, or None where all differ.

    Of n words about n * n / 2**43 are in it (12 of ten million), so it fits into the plan.
    """
    found = docs.select(F.explode(entities(F.col("text"))).alias("entity")).where(kind_of(F.col("entity")).isin("mail", "name"))
    found = found.select(F.explode(_identities(F.col("entity"))).alias("identity")).distinct()
    place = F.row_number().over(Window.partitionBy("drawn").orderBy("identity")) - 1
    rows = found.withColumn("drawn", _drawn(key, F.col("identity"))).select("identity", place.alias("place")).where("place > 0").collect()
    if not rows:
        return None
    return F.map_from_arrays(F.lit([r["identity"] for r in rows]), F.lit([r["place"] for r in rows]))


def mask(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``; other columns, NULL texts and all other characters stay."""
    places, text = shared_draws(docs, key), F.col("text")

    def write(found: Column, parts: Column) -> Column:
        others = F.transform(found, lambda e: surrogate(e, key, places))
        gaps = F.split(text, _ANY, -1)
        gaps = F.when(F.size(parts) > 0, F.transform(gaps, lambda gap: _mentions(gap, parts))).otherwise(gaps)
        return F.array_join(F.zip_with(gaps, others, lambda gap, s: F.concat(gap, F.coalesce(s, F.lit("")))), "")

    def change(found: Column) -> Column:
        names = F.filter(found, lambda e: kind_of(e) == "name")
        parts = F.flatten(F.transform(names, lambda e: _parts(key, e, places)))
        return _step([found, F.filter(parts, lambda p: F.length(p["word"]) > 1)], write)

    return docs.withColumn("text", F.when(F.size(entities(text)) > 0, _step([entities(text)], change)).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The secret key that the session names in ``KEY_SETTING``. Without one, a random key that is used
    this time only, so nobody can work surrogates back, but those of another run differ."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def masked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return mask(read_table(spark, data_dir, "documents"), session_key(spark))


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents with their personal data replaced."""
    return mask(docs, session_key(spark))
