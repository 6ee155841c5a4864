"""Declared schemas of the input tables, loading, registration and description."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWEETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweeted", T.BooleanType()),
    T.StructField("in_reply_to_screen_name", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("in_reply_to_user_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("description", T.StringType()),
])

STANCE_TRAINING = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("existence", T.StringType()),
    T.StructField("existence_confidence", T.StringType()),
])

LEXICON_POLARITY = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

LEXICON_SHIFTERS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
])

DICTIONARY_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "tweets": TWEETS,
    "accounts": ACCOUNTS,
    "stance_training": STANCE_TRAINING,
    "lexicon_polarity": LEXICON_POLARITY,
    "lexicon_shifters": LEXICON_SHIFTERS,
    "dictionary_words": DICTIONARY_WORDS,
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table under its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    return {n: load_table(spark, data_dir, n) for n in names}


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def conform(df: DataFrame, mapping: dict[str, str], schema: T.StructType) -> DataFrame:
    """Select, rename and cast columns: ``mapping`` maps output names to input names.

    Values that do not fit the target type become NULL (``try_cast``) instead
    of failing the job.
    """
    return df.select(*[F.col(mapping.get(f.name, f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def register_tables(spark: SparkSession, data_dir: str, database: str = "civicpulse",
                    cache: bool = False, names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Publish each input table under its own name in ``database``.

    The database is created when absent and every registration replaces the
    previous one, so running the job twice leaves one table per name. With
    ``cache`` the tables are cached in memory; values do not change. Returns one
    row per table with its row and column counts.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name in names:
        qualified = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{name}", path=table_path(data_dir, name),
                                  source="parquet", schema=SCHEMAS[name])
        if cache:
            spark.catalog.cacheTable(f"{database}.{name}")
        counted = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("n_rows"))
        rows.append(counted.select(F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"),
                                   F.lit(len(SCHEMAS[name].fields)).cast("int").alias("n_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def describe_tables(spark: SparkSession, database: str = "civicpulse",
                    names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """One row per column of each registered table: position, name and simple type."""
    rows = []
    for name in names:
        fields = spark.table(f"{database}.{name}").schema.fields
        rows.extend((name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, start=1))
    schema = "table_name string, position int, col_name string, data_type string"
    return spark.createDataFrame(rows, schema)
