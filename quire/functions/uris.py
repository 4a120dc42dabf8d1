"""URI expressions: split ``s3://bucket/key`` URIs and build source URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = "s3://"


def uri_bucket_key(uri: Column) -> Column:
    """Struct (bucket, key): strip one leading 's3://', split at the first '/'.

    With no '/', the bucket is the whole remainder and the key is ''.
    """
    rest = F.when(uri.startswith(SCHEME), F.substring(uri, len(SCHEME) + 1, 1 << 30)).otherwise(uri)
    slash = F.instr(rest, "/")
    bucket = F.when(slash == 0, rest).otherwise(F.substring(rest, F.lit(1), slash - 1))
    key = F.when(slash == 0, F.lit("")).otherwise(F.substring(rest, slash + 1, F.lit(1 << 30)))
    return F.struct(bucket.alias("bucket"), key.alias("key"))


def source_uri(bucket: Column, key: Column) -> Column:
    """'s3://' + bucket + '/' + key.

    A bucket given as a URI (starting with 's3://') has every 's3://' removed.
    """
    b = F.when(bucket.startswith(SCHEME), F.replace(bucket, F.lit(SCHEME), F.lit(""))).otherwise(bucket)
    return F.concat(F.lit(SCHEME), b, F.lit("/"), key)
