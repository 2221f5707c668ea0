"""Landed JSON records read with declared column types, and what does not fit them.

Inference reads every file once more, and one dirty value turns a whole column
into text.  Here the types are those of ``specs.FEED_COLUMNS``; a value that does
not fit its column is null, and :func:`type_misfits` counts such values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from dunning import specs
from dunning.sources import bronze
from dunning.sources.api_pages import STRICT

STRICT_TEXT = {"allowSingleQuotes": STRICT["allowSingleQuotes"]}


def _parsed(text: Column, kind: str, end: str) -> Column:
    """JSON text as ``kind``; null if it is none, or if anything follows its closing ``end``."""
    return F.when(F.right(text, F.lit(200)).rlike(rf"(^|\{end})[ \t\r\n]*\z"), F.from_json(text, kind, STRICT_TEXT))


def _fits(value: Column, declared) -> Column:
    """Whether a declared column takes a JSON value (a variant that is not null)."""
    kind = F.schema_of_variant(value)
    if isinstance(declared, LongType):
        return kind == "BIGINT"  # an integer within 64 bits, without point or exponent
    return F.lit(True) if isinstance(declared, StringType) else kind.startswith("OBJECT")


def declared_rows(records: DataFrame, feed: str) -> DataFrame:
    """The JSON text column ``record`` as the feed's declared columns; other columns follow.

    A field that is absent, null or of another type is null; text columns take any
    value as text.  A record that is not a JSON object is kept in
    ``_corrupt_record``, with all its fields null.
    """
    texts, values = F.col("_texts"), F.col("_values")
    columns = []
    for field in StructType.fromDDL(specs.FEED_COLUMNS[feed]).fields:
        value = values[field.name]
        if isinstance(field.dataType, StringType):
            column = texts[field.name]
        else:
            column = F.when(_fits(value, field.dataType), F.try_variant_get(value, "$", field.dataType.simpleString()))
        columns.append(column.alias(field.name))
    others = [c for c in records.columns if c != "record"]
    parsed = records.withColumns({"_texts": _parsed(F.col("record"), "map<string,string>", "}"),
                                  "_values": _parsed(F.col("record"), "map<string,variant>", "}")})
    return parsed.select(*columns, *others, F.when(texts.isNull(), F.col("record")).alias(bronze.CORRUPT))


def landed_records(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """(record, eventdate, depot_ts): every landed record of a feed as text, whatever the layout of its file.

    A file holds one object per line, or one array of objects on one line or over
    several.  A file that is neither is one record that is not valid JSON.
    """
    path, text, files = bronze.incoming_path(root, feed), F.col("value"), bronze.file_columns(spark)
    array = _parsed(text, "array<string>", "]")
    found = (F.when(F.trim(text) == "", F.array().cast("array<string>"))
             .when(_parsed(text, "map<string,string>", "}").isNotNull(), F.array(text)).otherwise(array))
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(found.alias("found"), *files)
    over_lines = lines.where("found is null").select("_file").distinct().checkpoint(eager=True)
    # as many paths at most as the driver lists anyway to plan the scan
    if paths := [r["_file"] for r in over_lines.collect()]:
        whole = spark.read.text(paths, wholetext=True).select(F.coalesce(array, F.array(text)).alias("found"), *files)
        lines = lines.join(over_lines, "_file", "left_anti").unionByName(whole)
    return bronze.timed_by_run(lines.select(F.explode("found").alias("record"), "eventdate", "depot_ts", "_file"), root, feed)


def type_misfits(records: DataFrame) -> DataFrame:
    """Per feed and field, the values found and those that the declared type does not take.

    ``records`` has ``flux`` and the JSON text ``record``.  Every declared column of
    a feed with records is listed, and every other field found, whose declared type
    is null.  Records that are not JSON objects have no fields.
    """
    fields = records.select("flux", F.explode(_parsed(F.col("record"), "map<string,variant>", "}")).alias("champ", "value"))
    declared = [(feed, f.name, "struct" if isinstance(f.dataType, StructType) else f.dataType.simpleString())
                for feed, ddl in specs.FEED_COLUMNS.items() for f in StructType.fromDDL(ddl).fields]
    types = records.sparkSession.createDataFrame(declared, "flux string, champ string, type_declare string")
    kind = F.schema_of_variant("value")
    per_kind = fields.groupBy("flux", "champ", kind.alias("kind")).agg(F.count("*").alias("n")).where("kind <> 'VOID'")
    expected = types.join(records.select("flux").distinct(), "flux", "left_semi")
    misfit = ((F.col("type_declare") == "bigint") & (F.col("kind") != "BIGINT")) | ((F.col("type_declare") == "struct") & ~F.col("kind").startswith("OBJECT"))
    found = fields.select("flux", "champ").distinct().join(per_kind, ["flux", "champ"], "left")
    return expected.join(found, ["flux", "champ"], "full").groupBy("flux", "champ", "type_declare").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_valeurs"),
        F.coalesce(F.sum(F.when(misfit, F.col("n"))), F.lit(0)).cast("bigint").alias("n_inadaptes"))
