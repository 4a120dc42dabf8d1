"""Web archive revisits: captures answered "not modified" get the content they refer to.

A revisit belongs to the latest earlier full response of the same address. This
as-of join runs over captures in the order of address and time, cut into ranges
of equal size wherever they fall, so that one busy address spreads over many
tasks. What a range does not know about its first address comes from the last
response of the ranges before it, one row for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.joins import materialize

# Header fields (in lower case) that a "not modified" answer may not change, since they describe the stored content.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type",
    "etag", "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """An address as it is compared: lower-case scheme and host without www., default port, fragment or last slash."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rest = F.substr(url, F.length(head) + 1)
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$|^(https://.*):443$", "$1$2"), r"://www\.", "://")
    return F.concat(head, F.regexp_replace(rest, r"/+(?=$|\?)", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Per revisit of ``captures``: the response it repeats, with merged headers.

    ``captures`` has record_id, url, ts, kind (``response`` or ``revisit``),
    headers (map, names in any case) and digest. Returns record_id, url, ts,
    result, response_id, digest and headers. The result is ``resolved``;
    ``no_response`` if no full response is earlier; or ``changed`` if the
    revisit's ETag, Last-Modified or digest contradicts the latest one. The
    revisit's headers replace the response's, except those that describe the
    stored content. Times that are equal count in the order of record_id. A null
    address or time gives ``no_response``; repeated rows are resolved alike.
    """
    fields = F.transform_keys(F.map_filter("headers", lambda k, v: v.isNotNull()), lambda k, v: F.lower(k))
    names = F.map_keys("headers")
    distinct = F.size(F.array_distinct(F.transform(names, F.lower))) == F.size(names)
    # Of names that differ only in case the last one holds.
    last = F.map_from_entries(
        F.transform(
            F.array_distinct(F.transform(names, F.lower)),
            lambda n: F.struct(n, F.element_at(F.filter(F.map_entries("headers"), lambda e: F.lower(e.key) == n), -1).value),
        )
    )
    rows = captures.select(
        "record_id", "url", "ts", "kind", "digest", canonical_url(F.col("url")).alias("address"),
        F.coalesce(F.when(distinct, fields).otherwise(last), F.create_map().cast("map<string,string>")).alias("headers"),
    )
    ordered = rows.repartitionByRange("address", "ts", "record_id").withColumn("range", F.spark_partition_id())
    ordered = materialize(ordered, "captures")

    sound = F.col("address").isNotNull() & F.col("ts").isNotNull()
    full = F.when((F.col("kind") == "response") & sound, F.struct("record_id", "headers", "digest"))
    inside = Window.partitionBy("address", "range").orderBy("ts", "record_id")
    near = ordered.withColumn("near", F.last(full, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))

    ends = ordered.where(full.isNotNull()).groupBy("address", "range").agg(
        F.max_by(F.struct("record_id", "headers", "digest"), F.struct("ts", "record_id")).alias("end")
    )
    ranges = ordered.where(sound).select("address", "range").distinct()
    crossing = ranges.groupBy("address").count().where("count > 1").select("address")
    before = Window.partitionBy("address").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranges.join(crossing, "address")
        .join(ends, ["address", "range"], "left")
        .select("address", "range", F.last("end", ignorenulls=True).over(before).alias("carried"))
    )
    found = near.where("kind = 'revisit'").join(carried, ["address", "range"], "left")
    response = F.when(sound, F.coalesce("near", "carried"))

    def contradicts(a: Column, b: Column) -> Column:
        return F.coalesce(a != b, F.lit(False))

    changed = (
        contradicts(F.col("headers")["etag"], F.col("r.headers")["etag"])
        | contradicts(F.col("headers")["last-modified"], F.col("r.headers")["last-modified"])
        | contradicts(F.col("digest"), F.col("r.digest"))
    )
    fixed = F.array(*map(F.lit, FIXED_HEADERS))
    newer = F.map_filter("headers", lambda k, v: ~F.array_contains(fixed, k))
    kept = F.map_filter("r.headers", lambda k, v: ~F.array_contains(F.map_keys(newer), k))
    result = F.when(F.col("r").isNull(), "no_response").when(changed, "changed").otherwise("resolved")
    return (
        found.withColumn("r", response)
        .withColumn("result", result)
        .select(
            "record_id", "url", "ts", "result",
            F.when(F.col("result") == "resolved", F.col("r.record_id")).alias("response_id"),
            F.when(F.col("result") == "resolved", F.coalesce("r.digest", "digest")).otherwise(F.col("digest")).alias("digest"),
            F.when(F.col("result") == "resolved", F.map_concat(kept, newer)).otherwise(F.col("headers")).alias("headers"),
        )
    )
