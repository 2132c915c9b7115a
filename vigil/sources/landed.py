"""Read landed CSV and JSON Lines objects into long-format cells.

Objects arrive as a table of physical lines ``(object_key, line_no, line)``.
Headers differ from object to object, so rows are kept long: one row per
``(object_key, row_no, column)``.  Every check and profile is then an
aggregation keyed by ``(object_key, column_name)``, and objects with any
header share one Spark plan.

Row numbers come from :func:`vigil.functions.rows.number_rows`, which never
puts a whole object in one task.  Cell splitting stays inside Spark SQL
expressions (``split`` for plain lines, one linear scan for lines holding
quotes), so there is no Python on the hot path.

Reading rules:

* CSV - the first non-empty line is the header (a leading U+FEFF dropped),
  the delimiter defaults to a comma with double-quote quoting; an empty cell
  is null, short rows are padded with nulls, extra cells are dropped, empty
  lines are skipped.  Cells keep their text as written.
* JSONL - lines empty after stripping are skipped; a line that is not exactly
  one JSON object is a warning; columns are the sorted union of keys;
  duplicate keys in a line keep the last value; NaN, Infinity and -Infinity
  are numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.cells import strip
from vigil.functions.rows import block_of, number_rows
from vigil.session import store

# JSON kind of a value from the schema of its variant, named as the JSON types are.
_KIND = """
CASE
  WHEN v IS NULL THEN 'absent'
  WHEN v = 'VOID' THEN 'null'
  WHEN v = 'STRING' THEN 'string'
  WHEN v = 'BOOLEAN' THEN 'boolean'
  WHEN startswith(v, 'ARRAY') THEN 'array'
  WHEN startswith(v, 'OBJECT') THEN 'object'
  ELSE 'number'
END
"""

# Python type names used in warnings about non-object lines.
_PY_TYPE = """
CASE
  WHEN startswith(schema_of_variant(__v), 'ARRAY') THEN 'list'
  WHEN schema_of_variant(__v) = 'STRING' THEN 'str'
  WHEN schema_of_variant(__v) = 'BOOLEAN' THEN 'bool'
  WHEN schema_of_variant(__v) = 'VOID' THEN 'NoneType'
  WHEN schema_of_variant(__v) IN ('DOUBLE', 'FLOAT') OR startswith(schema_of_variant(__v), 'DECIMAL') THEN 'float'
  ELSE 'int'
END
"""


@dataclass
class Landed:
    """Objects read from landed lines.

    * ``cells``: ``object_key, row_no, col_no, column_name, value, kind`` - one
      row per data row and header column (JSONL: every key of the object's
      union; a key the line lacks has kind ``absent``).  ``value`` is the cell
      text or null.
    * ``datasets``: ``object_key, format, columns, rows, warning_count,
      warnings`` - one row per object that has lines.
    * ``warnings``: ``object_key, line_no, warning`` - one row per bad line.
    """

    cells: DataFrame
    datasets: DataFrame
    warnings: DataFrame


def split_csv_line(line: Column, delimiter: str = ",") -> Column:
    """Cells of one CSV line as an array of text (quotes removed, ``""`` unescaped).

    Only a quote at the start of a cell opens a quoted part; text between its closing quote and the next delimiter
    belongs to the cell as written, and a quote that never closes ends with the line.  Lines with quotes are scanned
    once from left to right: the repetitions below never give text back, so neither time nor stack grow with the number
    of cells.
    """
    d = _re_escape(delimiter)
    quoted = '(?:[^"]++|"")*+'
    cells = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(f'{d}("{quoted}"?+[^{d}]*+|[^{d}]*+)'), F.lit(1))
    parts = f'(?s)^"({quoted})"?+(.*)$'
    unquoted = F.transform(
        cells,
        lambda x: F.when(
            x.startswith('"'),
            F.concat(F.replace(F.regexp_extract(x, parts, 1), F.lit('""'), F.lit('"')), F.regexp_extract(x, parts, 2)),
        ).otherwise(x),
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, d, -1)).otherwise(unquoted)


def _re_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_csv(lines: DataFrame, delimiter: str = ",") -> Landed:
    """Read CSV objects from their lines (all given lines are taken as CSV)."""
    staged = lines.select("object_key", "line_no", "line").withColumn("__keep", F.col("line") != "")
    names = lambda line: split_csv_line(F.regexp_replace(line, r"^\x{FEFF}", ""), delimiter)
    numbered, totals = number_rows(staged, "object_key", "line_no", "__keep", out="__rank", first_of="line", read_first=names)
    header = F.col("first_line")
    data = numbered.filter(F.col("__rank") > 1).select(
        "object_key",
        (F.col("__rank") - 1).alias("row_no"),
        split_csv_line(F.col("line"), delimiter).alias("__cells"),
        header.alias("__header"),
    )
    cells = data.select(
        "object_key",
        "row_no",
        "__cells",
        F.posexplode("__header").alias("__pos", "column_name"),
    ).select(
        "object_key",
        "row_no",
        (F.col("__pos") + 1).cast("int").alias("col_no"),
        "column_name",
        F.nullif(F.try_element_at("__cells", (F.col("__pos") + 1).cast("int")), F.lit("")).alias("value"),
    ).withColumn("kind", F.when(F.col("value").isNull(), "null").otherwise("string"))
    datasets = totals.select(
        "object_key",
        F.lit("csv").alias("format"),
        F.when(F.col("kept_rows") > 0, header).otherwise(F.array().cast("array<string>")).alias("columns"),
        F.greatest(F.col("kept_rows") - 1, F.lit(0)).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("bad_lines"),
        F.array().cast("array<string>").alias("warnings"),
    )
    warnings = lines.sparkSession.createDataFrame([], "object_key string, line_no bigint, warning string")
    return Landed(cells=cells, datasets=datasets, warnings=warnings)


def read_jsonl(lines: DataFrame) -> Landed:
    """Read JSON Lines objects from their lines (all given lines are taken as JSONL)."""
    t = strip(F.col("line"))
    texts = lines.select("object_key", "line_no", t.alias("__t")).filter(F.col("__t") != "")
    value = F.coalesce(F.try_parse_json("__t"), F.try_parse_json(_finite(F.col("__t"))))
    values = F.expr("try_variant_get(__v, '$', 'map<string,variant>')")
    # Several steps need to know which lines are good and their keys, and finding out means parsing them.
    judged = texts.withColumn("__reason", json_fault(F.col("__t"))).withColumn("__v", F.when(F.col("__reason").isNull(), value))
    staged = store(judged.withColumn("__keys", F.map_keys(values)).drop("__v")).withColumn("__good", F.col("__reason").isNull())
    warnings = staged.filter(~F.col("__good")).withColumn("__v", value).select(
        "object_key",
        "line_no",
        F.when(
            F.col("__reason") == "invalid_json",
            F.format_string("Line %d: JSON parse error", F.col("line_no")),
        )
        .otherwise(F.format_string("Line %d: Expected JSON object, got %s", F.col("line_no"), F.expr(_PY_TYPE)))
        .alias("warning"),
    )
    # The lines of an object mostly share their keys.
    keys = store(
        staged.filter("__good").select("object_key", "__keys").distinct()
        .select("object_key", F.explode("__keys").alias("k"))
        .groupBy("object_key")
        .agg(F.array_sort(F.collect_set("k")).alias("columns"))
    )
    numbered, totals = number_rows(staged.drop("__keys"), "object_key", "line_no", "__good", out="row_no", facts=keys)
    parsed = numbered.withColumn("__v", value).select(
        "object_key",
        "row_no",
        "columns",
        F.from_json("__t", "map<string,string>").alias("__text"),
        values.alias("__vals"),
    )
    # Dense cells: every row gets every key of its object's union, absent keys as null.
    cells = (
        parsed.select("object_key", "row_no", "__text", "__vals", F.posexplode("columns").alias("__pos", "column_name"))
        .select(
            "object_key",
            "row_no",
            (F.col("__pos") + 1).cast("int").alias("col_no"),
            "column_name",
            F.element_at("__text", F.col("column_name")).alias("value"),
            F.schema_of_variant(F.element_at("__vals", F.col("column_name"))).alias("v"),
        )
        .withColumn("kind", F.expr(_KIND))
        .withColumn("value", F.when(F.col("kind") == "number", F.btrim("value", F.lit('"'))).otherwise(F.col("value")))  # NaN is quoted
        .drop("v")
    )
    first_ten = (
        warnings.withColumn("__wr", F.row_number().over(Window.partitionBy("object_key").orderBy("line_no")))
        .filter(F.col("__wr") <= 10)
        .groupBy("object_key")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "warning"))).alias("__w"))
    )
    bad = warnings.groupBy("object_key").agg(F.count(F.lit(1)).alias("bad_lines")).join(
        first_ten, "object_key", "left"
    )
    objects = lines.select("object_key").distinct()
    datasets = (
        objects.join(totals, "object_key", "left")
        .join(keys, "object_key", "left")
        .join(bad, "object_key", "left")
        .select(
            "object_key",
            F.lit("jsonl").alias("format"),
            F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
            F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
            F.coalesce(F.col("__w.warning"), F.array().cast("array<string>")).alias("warnings"),
        )
    )
    return Landed(cells=cells, datasets=datasets, warnings=warnings)


def read_landed(lines: DataFrame, objects: DataFrame, delimiter: str = ",") -> Landed:
    """Read every listed object by its format and union the results.

    ``objects``: ``object_key, format`` (``csv`` or ``jsonl``; others are
    ignored here).  Lines of objects not listed are not read.
    """
    tagged = store(_lines_once(lines).join(objects.select("object_key", "format"), "object_key", "inner"))
    csv = read_csv(tagged.filter(F.col("format") == "csv").drop("format"), delimiter)
    jsonl = read_jsonl(tagged.filter(F.col("format") == "jsonl").drop("format"))
    return Landed(
        cells=csv.cells.unionByName(jsonl.cells),
        datasets=csv.datasets.unionByName(jsonl.datasets),
        warnings=jsonl.warnings,
    )


def _lines_once(lines: DataFrame) -> DataFrame:
    """Each physical line once: rows sharing (object_key, line_no) are copies.

    Copies are found as neighbours in blocks of lines, so lines are moved and sorted once.
    """
    places = Window.partitionBy("object_key", "__blk").orderBy("line_no")
    placed = lines.select("object_key", "line_no", "line", block_of("line_no").alias("__blk")).withColumn("__last", F.lag("line_no").over(places))
    return placed.filter(F.col("__last").isNull() | (F.col("__last") != F.col("line_no"))).select("object_key", "line_no", "line")


def _finite(text: Column) -> Column:
    """JSON text with 0 for NaN and the infinities.  It does so inside strings as well, which leaves a string a string."""
    finite = F.regexp_replace(text, r"(?<![^\s\[:,])(?:-?Infinity|NaN)(?![^\s\],}])", "0")
    return F.when(text.contains("NaN") | text.contains("Infinity"), finite).otherwise(text)


def json_fault(text: Column) -> Column:
    """Why stripped text is not exactly one JSON object; null if it is.

    ``not_object`` for one complete value of another kind, else ``invalid_json``.  A parser stops after the first value,
    so the text is parsed inside an array and inside an object: only one complete value fits both.
    """
    plain = _finite(text)
    fits = lambda before, after: F.try_parse_json(F.concat(F.lit(before), plain, F.lit(after))).isNotNull()
    complete = fits("[", "]") & fits('{"v":', "}")
    return F.when(~complete, "invalid_json").when(~text.startswith("{"), "not_object")


def malformed_json_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object: ``object_key, line_no, reason, line``; blank lines are skipped."""
    text = strip(F.col("line"))
    found = lines.where(text != "").select("object_key", "line_no", json_fault(text).alias("reason"), "line")
    return found.where(F.col("reason").isNotNull()).distinct()
