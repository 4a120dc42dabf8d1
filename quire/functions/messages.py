"""Expressions that decode message bodies and resolve their object keys.

Bodies are parsed once into a VARIANT with ``try_parse_json`` so all the logic
stays in JVM-side, code-generated expressions. Keys are looked up under the
aliases in ``KEY_ALIASES``, in order; the first truthy value wins, where null,
"", [], {}, 0 and false are not truthy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Key aliases of a message body, in precedence order.
KEY_ALIASES = ("s3_keys", "s3_key", "key", "s3Uri", "s3_uri")

KIND_OBJECT = "object"
KIND_RAW = "raw"
KIND_INVALID = "invalid"


# SQL for a body followed by its own checksum, as the two elements of a JSON list.
# Spark's parser stops after the first value, so only a body that is one whole
# JSON value leaves the checksum in second place.
_LISTED_SQL = "try_parse_json(concat('[', {b}, ',\"', sha2({b}, 256), '\"]'))"

# SQL for the kind of a body ({b}) from that list ({listed}): empty text and JSON
# that is not an object are invalid; text that does not parse (white space only
# included) is a raw key.
_KIND_SQL = f"""CASE WHEN {{b}} = '' THEN '{KIND_INVALID}'
  WHEN NOT coalesce(try_variant_get({{listed}}, '$[1]', 'string') = sha2({{b}}, 256), false) THEN '{KIND_RAW}'
  WHEN schema_of_variant(try_variant_get({{listed}}, '$[0]', 'variant')) LIKE 'OBJECT%' THEN '{KIND_OBJECT}'
  ELSE '{KIND_INVALID}' END"""


def _allow_repeated_fields(df: DataFrame) -> None:
    """Of a field that an object repeats, the last value holds."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_kind(df: DataFrame, body: str = "body") -> DataFrame:
    """df plus ``kind``: 'object', 'raw' or 'invalid' for its body column."""
    _allow_repeated_fields(df)
    cols = [f"`{c}`" for c in df.columns]
    b = f"`{body}`"
    listed = df.selectExpr(*cols, f"{_LISTED_SQL.format(b=b)} AS _listed")
    return listed.selectExpr(*cols, f"{_KIND_SQL.format(b=b, listed='_listed')} AS kind")


# SQL for one alias value ({sub}, a VARIANT) of type name {typ}: 'absent' when
# missing or falsy, 'keys' for a non-empty string or list of strings, else 'bad'.
_ALIAS_STATE_SQL = """CASE
  WHEN {sub} IS NULL OR {typ} = 'VOID' THEN 'absent'
  WHEN {typ} = 'STRING' THEN IF(length(try_variant_get({sub}, '$', 'string')) > 0, 'keys', 'absent')
  WHEN {typ} LIKE 'ARRAY%' THEN CASE
    WHEN size(try_variant_get({sub}, '$', 'array<variant>')) = 0 THEN 'absent'
    WHEN {typ} = 'ARRAY<STRING>' AND NOT exists(try_variant_get({sub}, '$', 'array<string>'), x -> x IS NULL)
      THEN 'keys'
    ELSE 'bad' END
  WHEN {typ} LIKE 'OBJECT%' THEN IF({typ} = 'OBJECT<>', 'absent', 'bad')
  WHEN {typ} = 'BOOLEAN' THEN IF(try_variant_get({sub}, '$', 'boolean'), 'bad', 'absent')
  WHEN try_variant_get({sub}, '$', 'double') IS NOT NULL
    THEN IF(try_variant_get({sub}, '$', 'double') = 0, 'absent', 'bad')
  ELSE 'bad'
END"""

# SQL for the key list an alias value gives when its state is 'keys'.
_ALIAS_KEYS_SQL = """CASE WHEN {typ} = 'STRING' THEN array(try_variant_get({sub}, '$', 'string'))
  ELSE try_variant_get({sub}, '$', 'array<string>') END"""


def with_resolved(df: DataFrame, body: str = "body") -> DataFrame:
    """df plus ``keys`` (array<string>) and ``valid`` (boolean) for its body column.

    Raw text is one key, unchanged. For an object the first truthy alias wins:
    a string is a one-element list, a list of strings is kept in order with its
    duplicates, any other truthy value makes the message invalid. With no truthy
    alias the whole body is the key. Empty bodies and non-object JSON are invalid.

    The work is split into successive projections so each alias is extracted
    from the parsed body once; each column is one SQL expression.
    """
    cols = [f"`{c}`" for c in df.columns]
    b = f"`{body}`"
    n = len(KEY_ALIASES)
    _allow_repeated_fields(df)
    step1 = df.selectExpr(*cols, f"{_LISTED_SQL.format(b=b)} AS _v")
    step2 = step1.selectExpr(
        *cols,
        f"{_KIND_SQL.format(b=b, listed='_v')} AS _kind",
        *[f"try_variant_get(_v, '$[0].{a}', 'variant') AS _sub_{i}" for i, a in enumerate(KEY_ALIASES)],
    )
    step3 = step2.selectExpr(
        *cols,
        "_kind",
        *[f"_sub_{i}" for i in range(n)],
        *[f"schema_of_variant(_sub_{i}) AS _typ_{i}" for i in range(n)],
    )
    step4 = step3.selectExpr(
        *cols,
        "_kind",
        *[f"_sub_{i}" for i in range(n)],
        *[f"_typ_{i}" for i in range(n)],
        *[_ALIAS_STATE_SQL.format(sub=f"_sub_{i}", typ=f"_typ_{i}") + f" AS _st_{i}" for i in range(n)],
    )
    key_cases = "\n".join(
        f"WHEN _st_{i} = 'keys' THEN {_ALIAS_KEYS_SQL.format(sub=f'_sub_{i}', typ=f'_typ_{i}')} "
        f"WHEN _st_{i} = 'bad' THEN NULL"
        for i in range(n)
    )
    valid_cases = "\n".join(f"WHEN _st_{i} = 'keys' THEN true WHEN _st_{i} = 'bad' THEN false" for i in range(n))
    keys = f"""CASE WHEN _kind = '{KIND_RAW}' THEN array({b})
        WHEN _kind = '{KIND_INVALID}' THEN CAST(NULL AS array<string>)
        {key_cases}
        ELSE array({b}) END AS keys"""
    valid = f"""CASE WHEN _kind = '{KIND_RAW}' THEN true WHEN _kind = '{KIND_INVALID}' THEN false
        {valid_cases}
        ELSE true END AS valid"""
    return step4.selectExpr(*cols, keys, valid)
