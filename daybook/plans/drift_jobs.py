"""Which fields the day documents have, and when the publisher changed them.

Documents are read without a schema, so a new, lost or retyped field shows up here
although the loader, which knows its fields, goes on without a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.history import global_row_number
from daybook.plans.fuel import PRICE_FIELDS
from daybook.plans.ingest_jobs import DOCUMENTS, LIST_FIELD
from daybook.session import through_parquet
from daybook.sources import snapshots as S
from daybook.sources.tables import read_table

#: JSON types by the first character of a value's text; all others begin numbers.
TYPES = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def json_type(value: str) -> Column:
    first = F.left(F.to_json(value), F.lit(1))
    return F.coalesce(F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])[first], F.lit("number"))


def document_fields(documents: DataFrame) -> DataFrame:
    """``landing_id, landed_at, level, field, json_type``, one row for each that a usable
    document has: names in its outer object (``document``) or in an object of its list
    (``record``)."""
    tvf = documents.sparkSession.tvf
    parsed = S.document_status(documents, "body", LIST_FIELD, list(PRICE_FIELDS)).where("reason is null").select(
        "landing_id", "landed_at", F.try_parse_json("body").alias("v")
    )

    def names(objects: DataFrame, level: str) -> DataFrame:
        named = objects.lateralJoin(tvf.variant_explode(F.col("v").outer())).where("key is not null")
        return named.select("landing_id", "landed_at", F.lit(level).alias("level"), F.col("key").alias("field"), json_type("value").alias("json_type"))

    lists = parsed.select("landing_id", "landed_at", F.variant_get("v", f"$.{LIST_FIELD}", "variant").alias("v"))
    records = lists.lateralJoin(tvf.variant_explode(F.col("v").outer())).select("landing_id", "landed_at", F.col("value").alias("v"))
    return names(parsed, "document").unionByName(names(records, "record")).distinct()


def field_drift(documents: DataFrame) -> DataFrame:
    """For every field and type: the number of documents with it, the first of them, the
    document right after the last of them (NULL if none follows), and whether the
    loader puts the field into a column.

    Documents are in order of landing. Those that cannot be loaded count for nothing.
    """
    fields = through_parquet(document_fields(documents), "document_fields")
    files = global_row_number(fields.select("landed_at", "landing_id").distinct(), [F.col("landed_at"), F.col("landing_id")], "place")
    files = through_parquet(files.select("landing_id", "place"), "document_order")
    landed = F.struct("landed_at", "landing_id")
    seen = fields.groupBy("level", "field", "json_type").agg(
        F.count(F.lit(1)).alias("documents"), F.min(landed)["landing_id"].alias("first_landing_id"), F.max(landed)["landing_id"].alias("last")
    )
    after = files.select(F.col("landing_id").alias("gone_landing_id"), (F.col("place") - 1).alias("place"))
    gone = seen.join(files.withColumnRenamed("landing_id", "last"), "last").join(after, "place", "left")
    loaded = (F.col("level") == "record") & F.col("field").isin(list(PRICE_FIELDS))
    return gone.select("level", "field", "json_type", "documents", "first_landing_id", "gone_landing_id", loaded.alias("loaded"))


def document_field_drift(spark: SparkSession, base: str) -> DataFrame:
    """Every field of the landed day documents, and the documents where it came and went."""
    return field_drift(read_table(spark, base, DOCUMENTS, spread=True))


_LOADED = ", ".join(f"'{name}'" for name in PRICE_FIELDS)
_KIND = """CASE json_type({0}) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END"""
DOCUMENT_FIELD_DRIFT_SQL = f"""WITH u AS (SELECT landing_id, landed_at, CAST(body AS JSON) AS j FROM snapshot_documents
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.{LIST_FIELD}'), '') = 'ARRAY'
  AND json_array_length(body, '$.{LIST_FIELD}') > 0),
o AS (SELECT *, lead(landing_id) OVER (ORDER BY landed_at, landing_id) AS after, row_number() OVER (ORDER BY landed_at, landing_id) AS place FROM u),
r AS (SELECT place, unnest(json_extract(j, '$.{LIST_FIELD}[*]')) AS j FROM o),
e AS (SELECT place, 'document' AS level, j, unnest(json_keys(j)) AS field FROM o
  UNION ALL SELECT place, 'record', j, unnest(json_keys(j)) FROM r WHERE json_type(j) = 'OBJECT'),
f AS (SELECT DISTINCT place, level, field, {_KIND.format("json_extract(j, '$.\"' || field || '\"')")} AS json_type FROM e),
a AS (SELECT level, field, json_type, count(*) AS documents, min(place) AS lo, max(place) AS hi FROM f GROUP BY ALL)
SELECT level, field, json_type, documents, x.landing_id AS first_landing_id, y.after AS gone_landing_id, level = 'record' AND field IN ({_LOADED}) AS loaded
FROM a JOIN o x ON x.place = lo JOIN o y ON y.place = hi"""
