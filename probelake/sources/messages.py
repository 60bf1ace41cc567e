"""Tester messages: one JSON document per tester file, decoded into die rows.

A message decodes when its value is one complete JSON object whose header
names the lot, wafer and device. Each ``parts`` record becomes one die row; the
``tests`` records with the same ``(x, y, td)`` form the die's measurement map.

Decoding is a projection, with no shuffle: per message, the test records are
sorted once by position and touchdown, and each part finds its own run of
records by binary search. Messages that do not decode are dead letters, each
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probelake.functions.documents import is_one_object

DOCUMENT = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField(
            "header",
            T.StructType(
                [
                    T.StructField("lot_id", T.StringType()),
                    T.StructField("wafer_id", T.StringType()),
                    T.StructField("device", T.StringType()),
                    T.StructField("test_program", T.StringType()),
                    T.StructField("tester", T.StringType()),
                    T.StructField("start_ts", T.StringType()),
                    T.StructField("n_parts", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "parts",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("x", T.IntegerType()),
                        T.StructField("y", T.IntegerType()),
                        T.StructField("td", T.IntegerType()),
                        T.StructField("hbin", T.IntegerType()),
                        T.StructField("sbin", T.IntegerType()),
                        T.StructField("site", T.IntegerType()),
                        T.StructField("t_ms", T.DoubleType()),
                        T.StructField("ts", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "tests",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("x", T.IntegerType()),
                        T.StructField("y", T.IntegerType()),
                        T.StructField("td", T.IntegerType()),
                        T.StructField("num", T.IntegerType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("result", T.DoubleType()),
                        T.StructField("flag", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def message_key_text() -> Column:
    """The key as UTF-8 text; NULL when the key is NULL or not valid UTF-8."""
    return F.try_validate_utf8(F.col("key").cast("string"))


def with_document(messages: DataFrame) -> DataFrame:
    """Add ``_text``, ``_is_object`` (one complete JSON object) and the parsed ``_doc``."""
    text = F.col("value").cast("string")
    return messages.withColumn("_text", text).withColumns(
        {
            "_is_object": is_one_object("_text"),
            "_doc": F.from_json("_text", DOCUMENT),
        }
    )


def failure_reason() -> Column:
    """Why a message does not decode, or NULL when it does (first reason that applies)."""
    header = F.col("_doc.header")
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.length("value") == 0, F.lit("empty_value"))
        .when(~F.col("_is_object"), F.lit("not_json"))
        .when(
            header.isNull() | header["lot_id"].isNull() | header["wafer_id"].isNull() | header["device"].isNull(),
            F.lit("missing_field"),
        )
    )


def _bound(sorted_tests: str, key: Column, strict: bool) -> Column:
    """Binary search in the tests sorted by position: how many have a position below
    ``key`` (``strict``) or at or below it."""
    op = "<" if strict else "<="
    steps = F.length(F.bin(F.size(sorted_tests)))  # each step halves what is left
    return F.aggregate(
        F.sequence(F.lit(1), steps),
        F.struct(F.lit(0).alias("lo"), F.size(sorted_tests).alias("hi")),
        lambda acc, _: F.when(acc["lo"] >= acc["hi"], acc).otherwise(
            F.when(
                _compare(F.get(F.col(sorted_tests), ((acc["lo"] + acc["hi"]) / 2).cast("int"))["k"], key, op),
                F.struct((((acc["lo"] + acc["hi"]) / 2).cast("int") + 1).alias("lo"), acc["hi"].alias("hi")),
            ).otherwise(F.struct(acc["lo"].alias("lo"), ((acc["lo"] + acc["hi"]) / 2).cast("int").alias("hi")))
        ),
        lambda acc: acc["lo"],
    )


def _compare(a: Column, b: Column, op: str) -> Column:
    return a < b if op == "<" else a <= b


def die_rows(decoded: DataFrame, measurement_type: str = "double") -> DataFrame:
    """One row per part record of decodable messages (``with_document`` output, reasons NULL).

    A test repeated on one touchdown counts with its last record; a record without
    a test name is skipped.
    The message's test records are sorted once by ``(x, y, td, name)``; each
    part finds its own run of records with two binary searches, so decoding
    stays linear-logarithmic in the size of the file and needs no shuffle.
    """
    tests = F.coalesce(F.col("_doc.tests"), F.array())
    keyed = F.array_sort(
        F.transform(
            F.filter(tests, lambda t: t["name"].isNotNull()),
            lambda t, i: F.struct(
                F.struct(t["x"].alias("x"), t["y"].alias("y"), t["td"].alias("td")).alias("k"),
                t["name"].alias("name"),
                i.alias("i"),
                t["result"].alias("result"),
            ),
        )
    )
    staged = decoded.select(
        F.coalesce(message_key_text(), F.col("_doc.file")).alias("stdf_filename"),
        F.col("_doc.header").alias("h"),
        F.col("_doc.parts").alias("parts"),
        keyed.alias("_sorted"),
    )

    def last_of_its_name(e, i):
        following = F.get("_sorted", i + 1)
        return ~(e["k"].eqNullSafe(following["k"]) & e["name"].eqNullSafe(following["name"]))

    staged = staged.select("stdf_filename", "h", "parts", F.filter("_sorted", last_of_its_name).alias("_tests"))

    def measured(p):
        key = F.struct(p["x"].alias("x"), p["y"].alias("y"), p["td"].alias("td"))
        lo = _bound("_tests", key, strict=True)
        hi = _bound("_tests", key, strict=False)
        run = F.slice("_tests", lo + 1, hi - lo)
        return F.map_from_entries(
            F.transform(run, lambda e: F.struct(e["name"].alias("key"), e["result"].cast(measurement_type).alias("value")))
        )

    dies = F.transform(F.col("parts"), lambda p: F.struct(p.alias("p"), measured(p).alias("m")))
    exploded = staged.select("stdf_filename", "h", F.explode(dies).alias("d"))
    return exploded.select(
        "stdf_filename",
        F.col("h.lot_id").alias("lot_id"),
        F.col("h.wafer_id").alias("wafer_id"),
        F.col("h.device").alias("device"),
        F.col("h.test_program").alias("test_program"),
        F.try_to_timestamp(F.col("d.p.ts")).alias("test_timestamp"),
        F.col("d.p.x").alias("die_x"),
        F.col("d.p.y").alias("die_y"),
        F.col("d.p.td").alias("touchdown"),
        F.col("d.p.hbin").alias("bin"),
        F.col("d.p.hbin").alias("hbin"),
        F.col("d.p.sbin").alias("soft_bin"),
        F.col("d.p.site").alias("site_num"),
        F.col("d.p.t_ms").cast("float" if measurement_type == "float" else "double").alias("test_time_ms"),
        F.col("d.m").alias("parametric_tests"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Messages with redeliveries removed: equal key (NULLs equal) and equal value count once."""
    return messages.withColumn("_h", F.sha2(F.col("value"), 256)).dropDuplicates(["key", "_h"]).drop("_h")


def assemble_die(messages: DataFrame) -> DataFrame:
    """Die rows of every decodable message, redeliveries counted once."""
    docs = with_document(distinct_messages(messages))
    rows = die_rows(docs.where(failure_reason().isNull()))
    return rows.select(
        "stdf_filename", "lot_id", "wafer_id", "device", "test_program", "test_timestamp", "die_x", "die_y",
        "touchdown", "bin", "soft_bin", "site_num", "test_time_ms", "parametric_tests",
    )


def dead_letters(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every message that does not decode, with its reason and size (redeliveries included)."""
    docs = with_document(messages).withColumn("reason", failure_reason()).where(F.col("reason").isNotNull())
    cols = [
        "topic",
        "partition",
        "offset",
        message_key_text().alias("message_key"),
        "reason",
        F.coalesce(F.length("value"), F.lit(0)).cast("long").alias("n_bytes"),
    ]
    if keep_value:
        cols.append("value")
    return docs.select(*cols)


def file_lineage(messages: DataFrame) -> DataFrame:
    """One row per tester file: when it was tested and delivered, whether it loaded, and whether all its die did.

    Documents are read where the messages lie; only their few declared facts are
    shuffled. A redelivery (equal key and value) counts as a delivery, but its die
    count once.
    """
    docs = with_document(messages)
    loads = failure_reason().isNull()
    facts = docs.select(
        F.coalesce(message_key_text(), F.col("_doc.file")).alias("file_name"),
        "key",
        F.sha2("value", 256).alias("_hash"),
        "timestamp",
        loads.alias("_loads"),
        F.when(loads, F.try_to_timestamp(F.col("_doc.header.start_ts"))).alias("_tested"),
        F.when(loads, F.col("_doc.header.n_parts")).cast("long").alias("_declared"),
        F.when(loads, F.greatest(F.size(F.coalesce("_doc.parts", F.array())), F.lit(0))).cast("long").alias("_rows"),
    ).where("file_name is not null")
    distinct = facts.groupBy("file_name", "key", "_hash").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        *[F.max(c).alias(c) for c in ("_loads", "_tested", "_declared", "_rows")],
    )
    files = distinct.groupBy("file_name").agg(
        F.sum("_deliveries").alias("deliveries"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
        F.max("_loads").alias("_loaded"),
        F.min("_tested").alias("tested_at"),
        # One missing declaration leaves the total unknown.
        F.when(F.count_if(F.col("_loads") & F.col("_declared").isNull()) == 0, F.sum("_declared")).alias("declared_die"),
        F.sum("_rows").alias("loaded_die"),
    )
    return files.select(
        "file_name",
        "deliveries",
        "first_received",
        "last_received",
        F.when(F.col("_loaded"), F.lit("loaded")).otherwise(F.lit("dead_letter")).alias("status"),
        "tested_at",
        "declared_die",
        "loaded_die",
        F.coalesce(F.col("declared_die") == F.col("loaded_die"), F.lit(False)).alias("complete"),
    )


DEAD_LETTER_SQL = """
WITH m AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS txt FROM tester_messages
), r AS (
  SELECT topic, "partition", "offset", try(decode(key)) AS message_key,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN octet_length(value) = 0 THEN 'empty_value'
              WHEN txt IS NULL OR NOT coalesce(json_valid(txt), false) OR json_type(txt) <> 'OBJECT' THEN 'not_json'
              WHEN json_extract_string(txt, '$.header.lot_id') IS NULL
                OR json_extract_string(txt, '$.header.wafer_id') IS NULL
                OR json_extract_string(txt, '$.header.device') IS NULL THEN 'missing_field' END AS reason,
         coalesce(octet_length(value), 0) AS n_bytes
  FROM m
)
SELECT * FROM r WHERE reason IS NOT NULL
"""
