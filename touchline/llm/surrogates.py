"""Replacing personal data in documents by surrogates.

Every detected entity gets a surrogate drawn with a secret key: the same
entity gets the same surrogate in all documents, and different entities get
different ones.  A surrogate has the type, format and script of the original,
and a name keeps its gender.
"""

import bisect
import hashlib
import hmac
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import add_columns, stored

#: Titles that tell a name and its gender.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
          "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]}
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=(?i:password)=)[^\s\"']{6,}|(?<=(?i:token) = \")[0-9A-Za-z_-]{16,}(?=\")",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "phone": r"(?<![\w.])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\w)|\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])",
}
NAME = re.compile(r"\b(?:(?P<f>" + "|".join(TITLES["f"]) + r")|(?P<m>" + "|".join(TITLES["m"]) + r"))\.? (?P<name>[^\W\d_a-zß-ÿа-я]\w+(?: [^\W\d_a-zß-ÿа-я]\w+)?)")
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
HINT = re.compile(r"[@\d]|AKIA|(?i:password)=|(?i:token) = \"|" + "|".join(t for titles in TITLES.values() for t in titles))
HEX = re.compile(r"[\da-f]+|[\dA-F]+")
ALPHABETS = {"latin": ("bdfgklmnprstv", "aeiou"), "cyrillic": ("бвгдклмнпрст", "аеиоу")}


def is_card(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def people(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, identity) of the people in a text.

    A title tells a person.  In the same text, the full name without its title and the surname with or without one
    mean that person too: the one named in full last before, or else the first one.
    """
    titled = [(*m.span("name"), "name_f" if m["f"] else "name_m", m["name"]) for m in NAME.finditer(text)]
    full = [(start, kind, name) for start, _, kind, name in titled if " " in name]
    if not full:
        return [(start, end, kind, name.lower()) for start, end, kind, name in titled]
    holders: dict[str, list[tuple[int, str, str]]] = {}
    for start, kind, name in full:
        for form in {name, name.split()[1]}:
            holders.setdefault(form.lower(), []).append((start, kind, name.lower()))
    forms = {form for _, _, name in full for form in (name, name.upper(), name.split()[1], name.split()[1].upper())}
    found = {start: (start, end, kind, name.lower()) for start, end, kind, name in titled}
    inside = {at for start, end, *_ in titled for at in range(start + 1, end)}
    for match in re.finditer(r"\b(?:" + "|".join(map(re.escape, sorted(forms, key=len, reverse=True))) + r")\b", text):
        start, title = match.start(), found.get(match.start())
        known = [h for h in holders[match[0].lower()] if title is None or h[1] == title[2]]
        if start in inside or not known or title and title[1] != match.end():
            continue
        _, kind, identity = known[max(0, bisect.bisect_right(known, start, key=lambda h: h[0]) - 1)]
        found[start] = (start, match.end(), kind, identity)
    return list(found.values())


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, identity) of the personal data in a text, without overlaps.

    Spellings of one entity share an identity: letter case does not matter, except in a secret that is no
    hexadecimal number, nor do the separators of numbers.
    """
    if not text or not HINT.search(text):
        return []
    found = []
    for match in ENTITY.finditer(text):
        value, kind = match[0], match.lastgroup
        if kind == "ip" and any(int(x) > 255 for x in value.split(".")):
            continue
        if kind == "card" and not is_card(re.sub(r"\D", "", value)):
            continue
        identity = re.sub(r"\D", "", value) if kind in ("card", "phone") else value if kind == "secret" and not HEX.fullmatch(value) else value.lower()
        found.append((match.start(), match.end(), kind, identity))
    for start, end, kind, identity in people(text):
        if not any(s < end and start < e for s, e, *_ in found):
            found.append((start, end, kind, identity))
    return sorted(found)


def draw(key: bytes, kind: str, identity: str, attempt: int) -> str:
    """The surrogate identity of an entity at the given attempt.

    From the second attempt on, signs are replaced too, and after every fourth the
    surrogate grows by a letter, digit or syllable, so that there are always enough
    different ones, also for ``******`` or for many addresses of one letter.
    """
    longer = attempt // 4
    digest = hmac.new(key, f"{kind}\0{identity}\0{attempt}".encode("utf-8", "replace"), hashlib.sha512).digest()
    stream = (b for i in range(1 << 20) for b in hashlib.sha512(digest + i.to_bytes(4, "big")).digest())
    if kind == "ip":
        return ".".join(str(1 + next(stream) % 254) for _ in range(4))
    if kind.startswith("name"):
        consonants, vowels = ALPHABETS["cyrillic" if re.search("[а-я]", identity) else "latin"]
        ending = {"name_f": vowels[0], "name_m": consonants[next(stream) % len(consonants)]}[kind]
        return " ".join("".join(consonants[next(stream) % len(consonants)] + vowels[next(stream) % 5] for _ in range(3 + longer))[:5 + 2 * longer] + ending
                        for _ in identity.split())
    local, at, domain = identity.partition("@")
    drawn = []
    for c in local + ("0" if kind in ("card", "phone") else "a") * longer:
        if c.isdigit():
            drawn.append(str(next(stream) % 10))
        elif c.isalpha() or attempt:
            letter = ("abcdef" if kind == "secret" and not re.search("[g-zG-Z]", identity) else "abcdefghijklmnopqrstuvwxyz")
            letter = letter[next(stream) % len(letter)]
            drawn.append(letter.upper() if c.isupper() else letter)
        else:
            drawn.append(c)
    if kind in ("card", "phone"):
        kept = 1 if kind == "card" else max(0, len(drawn) - 10)
        drawn[:kept] = identity[:kept]
    if kind == "card":
        odd = sum(int(d) for d in drawn[-3::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in drawn[-2::-2])
        drawn[-1] = str(-odd % 10)
    return "".join(drawn) + (f"{at}example.{'org' if domain.endswith('example.com') else 'com'}" if at else "")


def shaped(surrogate: str, original: str, kind: str) -> str:
    """A surrogate identity in the format in which the original was written."""
    if kind in ("card", "phone"):
        digits = iter(surrogate)
        return re.sub(r"\d", lambda _: next(digits), original) + "".join(digits)
    if kind.startswith("name"):
        surrogate = " ".join(surrogate.split()[-len(original.split()):])  # a surname alone stays one
        return surrogate.upper() if original.isupper() else surrogate.title()
    if kind == "secret":
        return surrogate.upper() if original.isupper() else surrogate
    local, at, domain = surrogate.partition("@")
    return local.upper() + at + domain if at and original.partition("@")[0].isupper() else surrogate


def assign(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, identity, surrogate), one to one, for the distinct entities of ``found``.

    A surrogate that another entity drew too, or that is itself an entity of the
    documents, is drawn again for all but the first of them.
    """
    @F.udf("string")
    def drawn(kind, identity, attempt):
        return draw(key, kind, identity, attempt)
    known = stored(found.select("kind", "identity").distinct())
    table = stored(known.withColumn("attempt", F.lit(0)).withColumn("surrogate", drawn("kind", "identity", "attempt")))
    while True:
        holders = table.groupBy("kind", "surrogate").agg(F.min("identity").alias("holder"))
        real = known.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("real"))
        checked = table.join(holders, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = (F.col("identity") != F.col("holder")) | F.col("real").isNotNull()
        if checked.where(clash).isEmpty():
            return table.select("kind", "identity", "surrogate")
        attempt = F.col("attempt") + clash.cast("int")
        table = stored(checked.select("kind", "identity", attempt.alias("attempt"), F.when(clash, drawn("kind", "identity", attempt)
                                                                                         ).otherwise(F.col("surrogate")).alias("surrogate")))


def replace_personal_data(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with surrogates in their texts, and ``replaced``, the number of replacements.

    Only documents with personal data are shuffled.  Null and empty texts stay
    as they are; a null id takes part, and rows that repeat an id are treated
    each for itself.  A column named replaced gives way to the new one.
    """
    docs = docs.drop("replaced")

    def start():
        return lambda texts: [[[dict(zip(("start", "end", "kind", "identity"), e)) for e in entities(t)] for t in texts]]
    marked = add_columns(docs, text_column, "__found array<struct<start:int,end:int,kind:string,identity:string>>", start)
    held = stored(marked.where(F.size("__found") > 0).withColumn("__row", F.monotonically_increasing_id()))
    mentions = held.select("__row", F.explode("__found").alias("m")).select("__row", "m.*")
    surrogates = mentions.join(assign(mentions, key), ["kind", "identity"]).groupBy("__row").agg(
        F.collect_list(F.struct("start", "end", "kind", "surrogate")).alias("__new"))

    @F.udf("string")
    def rewritten(text, new):
        pieces, at = [], 0
        for start, end, kind, surrogate in sorted(new):
            pieces += [text[at:start], shaped(surrogate, text[start:end], kind)]
            at = end
        return "".join(pieces) + text[at:]
    changed = held.join(surrogates, "__row").withColumn(text_column, rewritten(text_column, "__new")).withColumn("replaced", F.size("__new"))
    clean = marked.where(F.size("__found") == 0).withColumn("replaced", F.lit(0))
    columns = [*docs.columns, "replaced"]
    return clean.select(columns).unionByName(changed.select(columns))
