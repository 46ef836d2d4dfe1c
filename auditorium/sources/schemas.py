"""Declared schemas of the JSON bodies stored by the collectors.

Bodies are parsed with ``from_json`` against these schemas instead of
inferring them, so a malformed page never changes the table layout.
"""

from pyspark.sql import types as T

SERVICE_ERROR = T.StructType([
    T.StructField("error_code", T.IntegerType()),
    T.StructField("error_msg", T.StringType()),
])

CITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
])

MEMBER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("bdate", T.StringType()),
    T.StructField("city", CITY),
    T.StructField("can_access_closed", T.BooleanType()),
    T.StructField("is_closed", T.BooleanType()),
    T.StructField("deactivated", T.StringType()),
])

MEMBER_PAGE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("items", T.ArrayType(MEMBER)),
    T.StructField("error", SERVICE_ERROR),
])

FRIEND_LIST = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("items", T.ArrayType(T.LongType())),
])

PHOTO_SIZE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

PHOTO = T.StructType([
    T.StructField("album_id", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("sizes", T.ArrayType(PHOTO_SIZE)),
    T.StructField("text", T.StringType()),
])

PHOTO_PAGE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("items", T.ArrayType(PHOTO)),
])
