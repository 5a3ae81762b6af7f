"""People files that landed in the drop folder, as JSON lines or text.

JSON lines: ``landing/people/**.json``.  A line that is a JSON object
gives ``name`` (when it is a string) and ``age`` (a JSON number, or a
string that reads as a decimal number); anything else gives nulls.  Text
lines: ``landing/people/**.txt`` holding ``name, age``.  A file that landed
twice holds the same lines under the same ``(file_name, line_no)``, so
lines are deduplicated on that pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiq.functions.numbers import decimal_or_null, integer_value, is_integer_text
from topiq.functions.text import field, is_blank_line, split_fields, strip_bom, strip_space, with_prefix
from topiq.functions.json import strict_json_shape
from topiq.operators import health
from topiq.operators.preview import preview
from topiq.plans.common import landed, output_dir, write_parquet

PEOPLE_PREFIX = "landing/people/"
LINE_ID = ("file_name", "line_no")
PEOPLE_COLUMNS = ("file_name", "line_no", "name", "age")


def landed_lines(spark: SparkSession, tables_dir: str, prefix: str, suffix: str = "") -> DataFrame:
    """Distinct lines of the files under ``prefix`` ending in ``suffix``,
    with a leading byte-order mark removed."""
    rows = landed(spark, tables_dir).where(F.col("file_name").startswith(prefix))
    if suffix:
        rows = rows.where(F.col("file_name").endswith(suffix))
    return (rows.dropDuplicates(list(LINE_ID))
                .select(*LINE_ID, strip_bom(F.col("line")).alias("line")))


def _age(v) -> F.Column:
    kind = F.schema_of_variant(v)
    number = kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    return (F.when(number, F.variant_get(v, "$", "double"))
             .when(kind == "STRING", decimal_or_null(F.variant_get(v, "$", "string"))))


def people_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, name, age double)`` from the landed JSON lines."""
    lines = landed_lines(spark, tables_dir, PEOPLE_PREFIX, ".json").where(~is_blank_line(F.col("line")))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # The parser stops at the end of a value. Text after it shows in a list: only a whole value leaves two elements.
    whole = F.size(F.from_json(F.concat(F.lit("["), "line", F.lit(",0]")), "array<string>", strict)) == 2
    obj = F.when(whole, F.from_json(F.col("line"), "name variant, age variant", strict))
    name_v, age_v = F.col("_j.name"), F.col("_j.age")
    return (lines.withColumn("_j", obj)
                 .select(*LINE_ID,
                         F.when(F.schema_of_variant(name_v) == "STRING",
                                F.variant_get(name_v, "$", "string")).alias("name"),
                         _age(age_v).alias("age")))


# ------------------------------------------------------------ JSON queries

def people_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the landed people JSON lines into rows of name and age."""
    return people_json(spark, tables_dir)


def people_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the name column, keeping each line's identity."""
    return people_json(spark, tables_dir).select("file_name", "line_no", "name")


def people_age_plus_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name with age + 1; a null age stays null."""
    p = people_json(spark, tables_dir)
    return p.select("file_name", "line_no", "name", (F.col("age") + 1).alias("age_plus_one"))


def people_older_than_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with age > 21; null ages drop out."""
    return people_json(spark, tables_dir).where(F.col("age") > 21)


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per age value; null ages form one group."""
    return people_json(spark, tables_dir).groupBy("age").agg(F.count("*").alias("count"))


def people_temp_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register session view ``people`` and query it with SQL."""
    people_json(spark, tables_dir).createOrReplaceTempView("people")
    return spark.sql("SELECT * FROM people")


def people_global_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share the data as global view ``global_temp.people`` and read it back
    from a new session; both reads must agree."""
    people_json(spark, tables_dir).createOrReplaceGlobalTempView("people")
    same = spark.sql("SELECT * FROM global_temp.people")
    other = spark.newSession().sql("SELECT * FROM global_temp.people")
    if same.schema != other.schema:
        raise RuntimeError("global view differs between sessions")
    return other


def table_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``(file_name, line_no)`` order."""
    return preview(people_json(spark, tables_dir), ["file_name", "line_no"], n)


def people_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability a JSON reader infers from all
    landed people JSON lines (blank lines skipped, byte-order marks removed)."""
    lines = landed_lines(spark, tables_dir, PEOPLE_PREFIX, ".json").where(~is_blank_line(F.col("line")))
    shaped = lines.select(strict_json_shape(F.col("line")).alias("shape"))
    return health.inferred_schema(shaped, [])


# ------------------------------------------------------------ text queries

def people_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ``name, age`` text lines split on commas, with the field count."""
    lines = landed_lines(spark, tables_dir, PEOPLE_PREFIX, ".txt")
    parts = split_fields(F.col("line"))
    return lines.select(*LINE_ID, "line", F.size(parts).alias("n_fields"),
                        field(parts, 0).alias("name"), field(parts, 1).alias("age_text"))


def teenager_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text people with an integer age from 13 to 19, labelled ``Name: <name>``.

    Lines with fewer than two fields or no readable integer age go to the
    job's quarantine table."""
    p = people_text(spark, tables_dir)
    readable = (F.col("n_fields") >= 2) & F.coalesce(is_integer_text(F.col("age_text")), F.lit(False))
    staged = p.select(*LINE_ID, "line", "name", readable.alias("ok"),
                      integer_value(F.col("age_text")).alias("age"))
    path = output_dir(spark, "teenager_labels", tables_dir)
    write_parquet(staged.where(~F.col("ok")).select(*LINE_ID, "line"), f"{path}/quarantine")
    return (staged.where(F.col("ok") & F.col("age").between(13, 19))
                  .select(*LINE_ID, with_prefix("Name: ", F.col("name")).alias("label")))


def people_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text people as two strings, name and stripped age, queried through
    view ``people``; lines with fewer than two fields are quarantined."""
    p = people_text(spark, tables_dir)
    path = output_dir(spark, "people_text_columns", tables_dir)
    write_parquet(p.where(F.col("n_fields") < 2).select(*LINE_ID, "line"), f"{path}/quarantine")
    (p.where(F.col("n_fields") >= 2)
      .select(*LINE_ID, "name", strip_space(F.col("age_text")).alias("age"))
      .createOrReplaceTempView("people"))
    return spark.sql("SELECT file_name, line_no, name, age FROM people")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the tables registered as views under their own
# names; the tests compare each job with its statement.

PEOPLE_JSON_CTE = r"""
WITH lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
  FROM landed_lines
  WHERE starts_with(file_name, 'landing/people/') AND ends_with(file_name, '.json')),
docs AS (
  SELECT file_name, line_no,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS doc
  FROM lines WHERE NOT regexp_matches(line, '^\s*$')),
people AS (
  SELECT file_name, line_no,
         CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
         CASE WHEN json_type(doc, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(doc ->> '$.age' AS DOUBLE)
              WHEN json_type(doc, '$.age') = 'VARCHAR'
                   AND regexp_matches(trim(doc ->> '$.age'), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(doc ->> '$.age') AS DOUBLE) END AS age
  FROM docs)
"""

PEOPLE_JSON_SQL = PEOPLE_JSON_CTE + "SELECT file_name, line_no, name, age FROM people"
PEOPLE_NAMES_SQL = PEOPLE_JSON_CTE + "SELECT file_name, line_no, name FROM people"
PEOPLE_AGE_PLUS_ONE_SQL = PEOPLE_JSON_CTE + "SELECT file_name, line_no, name, age + 1 AS age_plus_one FROM people"
PEOPLE_OLDER_THAN_21_SQL = PEOPLE_JSON_CTE + "SELECT file_name, line_no, name, age FROM people WHERE age > 21"
PEOPLE_COUNT_BY_AGE_SQL = PEOPLE_JSON_CTE + "SELECT age, count(*) AS count FROM people GROUP BY age"
PEOPLE_PREVIEW_SQL = PEOPLE_JSON_CTE + """
SELECT file_name, line_no, name, age FROM people ORDER BY file_name COLLATE "C", line_no LIMIT 20
"""
