"""Headed CSV files: read with a declared schema, ingest into named tables,
and infer column types from the text when no schema is declared.

Files are read splittably (one record per line); quoted fields may hold
commas and doubled quotes. ``multiline=True`` handles quoted line breaks at
the cost of one task per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyforge.sources.warehouse import Warehouse, check_identifier

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """A headed CSV file (or folder of part files). Empty unquoted fields are
    nulls. Without a schema every column is text."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder: empty fields for nulls, doubled quotes."""
    (df.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("dateFormat", DATE_FORMAT).mode("errorifexists").csv(path))


def ingest_csv_tables(spark: SparkSession, wh: Warehouse, csv_root: str, names: list[str] | str,
                      schemas: dict[str, str | StructType] | None = None, multiline: bool = False) -> DataFrame:
    """Load ``<csv_root>/<name>.csv`` into table ``<name>`` for each name,
    replacing its contents. Without ``schemas``, column types come from the
    values. Names must be plain identifiers. A table whose
    file is missing or unreadable fails without touching its old contents;
    the others still load. Returns ``(table_name, row_count)``; raises after
    loading the rest if any table failed."""
    names = [names] if isinstance(names, str) else list(names)
    for n in names:
        check_identifier(n)
    done, failures = [], {}
    for n in names:
        path = f"{csv_root.rstrip('/')}/{n}.csv"
        try:
            df = read_undeclared_csv(spark, path) if schemas is None else read_csv(spark, path, schemas[n], multiline)
            wh.overwrite(n, df)
            done.append((n, wh.read(n).count()))
        except Exception as exc:
            failures[n] = exc
    if failures:
        detail = "; ".join(f"{n}: {type(e).__name__}: {str(e)[:200]}" for n, e in failures.items())
        raise RuntimeError(f"ingest failed for {sorted(failures)} (old tables left intact): {detail}")
    return spark.createDataFrame(done, "table_name string, row_count bigint")


# ---------------------------------------------------------------- type inference

_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def column_types(text: DataFrame) -> list[tuple[str, str]]:
    """Each column with the narrowest of int, bigint, double, date, timestamp
    that every non-empty value fits, else string (also for an all-empty
    column), from one aggregate over all rows."""
    aggs = []
    for i, c in enumerate(text.columns):
        v = F.col(f"`{c}`")
        present = v.isNotNull() & (v != "")
        checks = {
            "n": present,
            "int": v.rlike(_INT) & F.expr(f"try_cast(`{c}` AS INT)").isNotNull(),
            "bigint": v.rlike(_INT) & F.expr(f"try_cast(`{c}` AS BIGINT)").isNotNull(),
            "double": v.rlike(_DECIMAL),
            "date": v.rlike(_DATE) & F.expr(f"try_to_date(`{c}`, 'yyyy-MM-dd')").isNotNull(),
            "datetime": v.rlike(_DATETIME) & F.expr(f"try_to_timestamp(`{c}`)").isNotNull(),
        }
        aggs += [F.count_if(present & cond).alias(f"{k}_{i}") for k, cond in checks.items()]
    row, found = text.agg(*aggs).first(), []
    for i, c in enumerate(text.columns):
        n = row[f"n_{i}"]
        kind = next((k for k in ("int", "bigint", "double", "date") if n and row[f"{k}_{i}"] == n), "string")
        if kind == "string" and n and row[f"date_{i}"] + row[f"datetime_{i}"] == n:
            kind = "timestamp"
        found.append((c, kind))
    return found


def infer_csv_types(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """``(file_name, column_name, inferred_type)`` for each column of each file."""
    rows = [(name, *column) for name, path in files.items() for column in column_types(read_csv(spark, path))]
    return spark.createDataFrame(rows, "file_name string, column_name string, inferred_type string")


def read_undeclared_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file of unknown columns, typed by its values. Quoted text may
    hold line breaks; empty fields are nulls; times have no zone."""
    text = read_csv(spark, path, multiline=True)
    types = [(c, "timestamp_ntz" if kind == "timestamp" else kind) for c, kind in column_types(text)]
    return text.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).cast(kind).alias(c) for c, kind in types])


# ---------------------------------------------------------------- damaged files

def read_damaged_csv(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """A headed CSV file some of whose lines may not fit ``schema``: one row per line.

    Adds to the declared columns ``line``, ``reason``, ``bad_column`` and ``texts``, null
    for sound lines. A damaged line has its text as it stood in ``line``, its fields as
    text in ``texts``, and as ``reason`` ``missing_fields``, ``extra_fields`` or
    ``bad_value``; then ``bad_column`` is the first column whose value doesn't fit its type."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f"`{f.name}`" for f in schema]
    options = {
        "mode": "PERMISSIVE", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": DATE_FORMAT,
    }
    rows = (
        spark.read.options(**options, header=True, multiLine=multiline, columnNameOfCorruptRecord="line")
        .schema(StructType([*schema.fields, StructField("line", StringType())])).csv(path)
    )
    as_text = ", ".join(f"{n} string" for n in names)
    text_options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items()}
    rows = rows.withColumn("texts", F.when(F.col("line").isNotNull(), F.from_csv("line", as_text, text_options)))
    separators = F.length(F.regexp_replace(F.regexp_replace("line", '"[^"]*"', ""), "[^,]", ""))
    misfit = F.coalesce(*[F.when(F.col(f"texts.{n}").isNotNull() & F.col(n).isNull(), F.lit(f.name)) for n, f in zip(names, schema)])
    reason = (
        F.when(F.col("line").isNull(), None)
        .when(separators < len(names) - 1, "missing_fields")
        .when(separators > len(names) - 1, "extra_fields")
        .otherwise("bad_value")
    )
    return rows.withColumn("reason", reason).withColumn("bad_column", F.when(F.col("reason") == "bad_value", misfit))


def ingest_damaged_csv(spark: SparkSession, wh: Warehouse, csv_root: str, name: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """Load the sound lines of ``<csv_root>/<name>.csv`` into table ``<name>`` and the
    damaged ones, with their reason, into ``<name>_rejected``.

    The file is read once, into ``<name>_lines``, which has both and is returned."""
    lines = f"{name}_lines"
    wh.overwrite(lines, read_damaged_csv(spark, f"{csv_root.rstrip('/')}/{name}.csv", schema, multiline))
    read = wh.read(lines)
    wh.overwrite(name, read.where("reason is null").drop("line", "reason", "bad_column", "texts"))
    wh.overwrite(f"{name}_rejected", read.where("reason is not null").select("line", "reason", "bad_column"))
    return read
