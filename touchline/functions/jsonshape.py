"""Decoding JSON text into the fixed event and insight shapes.

Values are parsed once into Spark's VARIANT type, which keeps the JSON kind of
every member (text, number, object, list, null).  Members are then read with
the coercions of a strict object mapper:

* text members accept text, numbers (as their decimal text) and booleans;
* integer members accept numbers (fractions truncated) and quoted integers;
* decimal members accept numbers and quoted numbers;
* a nested object may carry only its own members, and a list must be a list.

Anything else is a rejection with a reason: ``malformed`` (not one JSON
object), ``unknown_field`` (an unknown member inside a nested object) or
``wrong_shape`` (a member of the wrong kind).

Each member costs three built-in lookups: its VARIANT, its kind text from
``schema_of_variant`` (checked with one regular expression) and a typed cast.
Key sets are only listed for the rare objects that fail the kind check, so
the common record never builds a map.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
WRONG_SHAPE = "wrong_shape"

ITEM_OBJECTS = ["team", "type", "from", "to"]
LOCATION_OBJECTS = ["start", "end"]
INSIGHT_MEMBERS = ["matchId", "team", "insight", "tempoRegulamentar"]

ITEM_TYPE = "struct<id string, name string>"
LOCATION_TYPE = "struct<frame int, time double, x double, y double>"

# Kinds a member may have, as schema_of_variant writes them.
_NUM = r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)"
_TEXT_KINDS = rf"(VOID|STRING|BOOLEAN|{_NUM})"
_NUM_KINDS = rf"(VOID|STRING|{_NUM})"
_ITEM_OK = rf"OBJECT<(id: {_TEXT_KINDS})?(, )?(name: {_TEXT_KINDS})?>"
ITEM_OK = rf"^{_ITEM_OK}$"
LOCATION_OK = (rf"^OBJECT<(frame: {_NUM_KINDS})?(, )?(time: {_NUM_KINDS})?(, )?"
               rf"(x: {_NUM_KINDS})?(, )?(y: {_NUM_KINDS})?>$")
ITEM_LIST_OK = rf"^ARRAY<(VOID|{_ITEM_OK})>$"
SCALAR_NUM_OK = rf"^{_NUM_KINDS}$"


def parsed_json(df: DataFrame, text: Column) -> Column:
    """``text`` as a VARIANT, null if it is not JSON; of a repeated member the last one counts.

    Spark takes repeated members from a session setting, so it is set on the session of ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a VARIANT object as a VARIANT, SQL null if absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: 'VOID', 'STRING', 'BIGINT', 'OBJECT<...>', ..."""
    return F.schema_of_variant(v)


def _absent(k: Column) -> Column:
    return k.isNull() | (k == "VOID")


def _unknown_keys(v: Column, known) -> Column:
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(n) for n in known]))) > 0, F.lit(False))


def _item_reason(v: Column, k: Column) -> Column:
    """Null when a ``{id, name}`` member is acceptable, else its rejection reason."""
    return (F.when(_absent(k) | k.rlike(ITEM_OK), F.lit(None).cast("string"))
            .when(k.startswith("OBJECT") & _unknown_keys(v, ["id", "name"]), F.lit(UNKNOWN_FIELD))
            .otherwise(F.lit(WRONG_SHAPE)))


def _location_reason(v: Column, k: Column, value: Column) -> Column:
    """Null when a ``{frame, time, x, y}`` member is acceptable, else its reason.

    Quoted numbers pass the kind check; one that does not convert, or an
    integer out of range, leaves its cast null and is a wrong shape.
    """
    lost = F.lit(False)
    for leaf in ["frame", "time", "x", "y"]:
        lost = lost | (k.contains(f"{leaf}: ") & ~k.contains(f"{leaf}: VOID") & value[leaf].isNull())
    return (F.when(_absent(k), F.lit(None).cast("string"))
            .when(k.rlike(LOCATION_OK) & ~lost, F.lit(None).cast("string"))
            .when(k.startswith("OBJECT") & _unknown_keys(v, ["frame", "time", "x", "y"]), F.lit(UNKNOWN_FIELD))
            .otherwise(F.lit(WRONG_SHAPE)))


def _int_reason(k: Column, value: Column) -> Column:
    return F.when(_absent(k) | (k.rlike(SCALAR_NUM_OK) & value.isNotNull()),
                  F.lit(None).cast("string")).otherwise(F.lit(WRONG_SHAPE))


def _element_reason(e: Column) -> Column:
    return _item_reason(e, kind(e))


def _list_reason(v: Column, k: Column, lone_ok: bool) -> Column:
    """Null when subtypes is acceptable: null, or a list of null or ``{id, name}`` elements."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    reasons = F.filter(F.transform(arr, _element_reason), lambda r: r.isNotNull())
    worst = F.when(F.array_contains(reasons, UNKNOWN_FIELD), F.lit(UNKNOWN_FIELD)).otherwise(
        F.when(F.size(reasons) > 0, F.lit(WRONG_SHAPE)))
    out = F.when(_absent(k) | k.rlike(ITEM_LIST_OK), F.lit(None).cast("string"))
    if lone_ok:
        out = out.when(k.startswith("OBJECT"), _item_reason(v, k))
    return out.when(k.startswith("ARRAY"), worst).otherwise(F.lit(WRONG_SHAPE))


def decode_event_columns(df: DataFrame, vcol: str, lone_subtypes_ok: bool = False) -> DataFrame:
    """Add ``_reason`` and the nine typed event members decoded from VARIANT column ``vcol``.

    ``_reason`` is null for an accepted object.  Unknown top-level members are
    ignored; missing or null ``index`` and ``period`` become 0.  With
    ``lone_subtypes_ok`` a single subtypes object reads as a one-element list,
    as match documents allow; the log decoder rejects it.
    """
    v = F.col(vcol)
    base = df.columns
    members = ITEM_OBJECTS + LOCATION_OBJECTS + ["subtypes", "index", "period"]
    s1 = df.select(*base, *[member(v, m).alias(f"_d_{m}") for m in members])
    typed = {m: F.try_variant_get(F.col(f"_d_{m}"), "$", ITEM_TYPE) for m in ITEM_OBJECTS}
    typed.update({m: F.try_variant_get(F.col(f"_d_{m}"), "$", LOCATION_TYPE) for m in LOCATION_OBJECTS})
    sub = F.col("_d_subtypes")
    sub_list = F.try_variant_get(sub, "$", "array<" + ITEM_TYPE + ">")
    if lone_subtypes_ok:
        sub_list = F.coalesce(sub_list, F.array(F.try_variant_get(sub, "$", ITEM_TYPE)))
    typed["subtypes"] = sub_list
    typed["index"] = F.try_variant_get(F.col("_d_index"), "$", "int")
    typed["period"] = F.try_variant_get(F.col("_d_period"), "$", "int")
    s2 = s1.select(*s1.columns,
                   *[kind(F.col(f"_d_{m}")).alias(f"_k_{m}") for m in members],
                   *[typed[m].alias(f"_t_{m}") for m in members])

    def k(m):
        return F.col(f"_k_{m}")

    def t(m):
        return F.col(f"_t_{m}")

    reasons = [_item_reason(F.col(f"_d_{m}"), k(m)) for m in ITEM_OBJECTS]
    reasons += [_location_reason(F.col(f"_d_{m}"), k(m), t(m)) for m in LOCATION_OBJECTS]
    reasons.append(_list_reason(sub, k("subtypes"), lone_subtypes_ok))
    reasons += [_int_reason(k(m), t(m)) for m in ["index", "period"]]
    found = F.array(*reasons)
    is_object = F.coalesce(F.ltrim(F.col("value"), F.lit(" \t\r\n")).startswith("{") & v.isNotNull(), F.lit(False)) \
        if "value" in base else F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))
    reason = (F.when(~is_object, F.lit(MALFORMED))
              .when(F.array_contains(found, UNKNOWN_FIELD), F.lit(UNKNOWN_FIELD))
              .when(F.array_contains(found, WRONG_SHAPE), F.lit(WRONG_SHAPE)))
    value_of = {m: t(m) for m in members}
    value_of["subtypes"] = F.when(~_absent(k("subtypes")), t("subtypes"))
    value_of["index"] = F.coalesce(t("index"), F.lit(0))
    value_of["period"] = F.coalesce(t("period"), F.lit(0))
    order = ["index", "team", "type", "subtypes", "start", "end", "period", "from", "to"]
    return s2.select(*base, reason.alias("_reason"), *[value_of[n].alias(n) for n in order])


def decode_insight_columns(df: DataFrame, vcol: str) -> DataFrame:
    """Add ``_reason`` and the four insight members (wire names) decoded from ``vcol``.

    An insight is one JSON object whose members are only the four wire names,
    each text or null; a missing member is null.
    """
    v = F.col(vcol)
    base = df.columns
    s1 = df.select(*base, *[member(v, n).alias(f"_d_{n}") for n in INSIGHT_MEMBERS])
    s2 = s1.select(*s1.columns, *[kind(F.col(f"_d_{n}")).alias(f"_k_{n}") for n in INSIGHT_MEMBERS])
    wrong = F.lit(False)
    for n in INSIGHT_MEMBERS:
        kn = F.col(f"_k_{n}")
        wrong = wrong | ~(_absent(kn) | (kn == "STRING"))
    is_object = F.coalesce(F.ltrim(F.col("value"), F.lit(" \t\r\n")).startswith("{") & v.isNotNull(), F.lit(False))
    reason = (F.when(~is_object, F.lit(MALFORMED))
              .when(_unknown_keys(v, INSIGHT_MEMBERS), F.lit(UNKNOWN_FIELD))
              .when(wrong, F.lit(WRONG_SHAPE)))
    values = [F.try_variant_get(F.col(f"_d_{n}"), "$", "string").alias(n) for n in INSIGHT_MEMBERS]
    return s2.select(*base, reason.alias("_reason"), *values)
