"""Jobs over the line feeds: key,value pairs, profit lines, integers and text.

Line feeds arrive as files; ``line_id`` rises in arrival order and is the
order for count windows and "first line" rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import decode as dec
from eventide.operators import count_window as cw
from eventide.operators.routing import number_rules, parity_rules, route, by_label
from eventide.operators.windows import exact_long_sum, tumbling_rollup
from eventide.functions.timefn import epoch_ms
from eventide.sinks.text import tuple_text, write_delimited
from eventide.sources import read_lines
from eventide.streaming.runner import new_job_dir

GROUP_SIZE = 10
# line_id ranges per chunk when numbering a key's lines; see operators.ordered.
LINE_CHUNK = 1 << 20
DAY_MS = 86_400_000
PROFIT_WINDOW_MS = 2_000


def _line_chunk(col: str = "line_id"):
    return F.floor(F.col(col) / F.lit(LINE_CHUNK))


# --- key,value pairs --------------------------------------------------------------------------

def decode_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, key, value`` for every well-formed ``key,value`` line."""
    return dec.decode_pairs(read_lines(spark, root, "pair_lines")).select("line_id", "key", "value")


def count_window_pairs(spark: SparkSession, root: str, n: int = GROUP_SIZE) -> DataFrame:
    """Per key, each full group of ``n`` consecutive values in line order, with its sum."""
    pairs = decode_pairs(spark, root)
    return cw.count_window(pairs, ["key"], "value", ["line_id"], _line_chunk(), n)


def count_window_pending(spark: SparkSession, root: str, n: int = GROUP_SIZE) -> DataFrame:
    """Per key, the values of its unfinished last group, as a count-window job keeps in state."""
    pairs = decode_pairs(spark, root)
    return cw.count_window_pending(pairs, ["key"], "value", ["line_id"], _line_chunk(), n)


def batches_of_ten_text(spark: SparkSession, root: str, n: int = GROUP_SIZE) -> DataFrame:
    """Full groups rendered as ``'( v1 ... vn,total)'`` lines, without the key."""
    groups = count_window_pairs(spark, root, n)
    return groups.select(cw.render_group(F.col("values"), F.col("total")).alias("value"))


def pair_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per key: number of values and their exact sum as ``decimal(38,0)``."""
    pairs = decode_pairs(spark, root)
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n"),
                                    F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"))


# --- profit lines -----------------------------------------------------------------------------

def decode_profit(spark: SparkSession, root: str) -> DataFrame:
    """Typed profit lines; the date field is never read."""
    return dec.decode_profit(read_lines(spark, root, "profit_lines"))


def profit_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    """Profit total, line count and distinct products per month name and category."""
    rows = decode_profit(spark, root)
    return rows.groupBy("month", "category").agg(
        exact_long_sum("profit", "profit total").alias("total"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("product").alias("products"))


def profit_rollup(spark: SparkSession, root: str, size_ms: int) -> DataFrame:
    """Per month and arrival window: first line's category and product, total, count, average."""
    rows = decode_profit(spark, root).withColumn("t_ms", epoch_ms(F.col("arrived")))
    return tumbling_rollup(rows, ["month"], "t_ms", "profit", size_ms,
                           carry=["category", "product"], order_by=["line_id"])


def profit_daily_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month name and UTC arrival day."""
    return profit_rollup(spark, root, DAY_MS)


def monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    """Per month name and 2-second arrival window."""
    return profit_rollup(spark, root, PROFIT_WINDOW_MS)


def monthly_profit_text(rollup: DataFrame) -> DataFrame:
    """``(month,category,product,total,n)`` text lines."""
    return rollup.select(tuple_text("month", "category", "product", "total", "n").alias("value"))


# --- integers ---------------------------------------------------------------------------------

def decode_numbers(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, arrived, value`` for every line holding one 32-bit integer."""
    return dec.decode_numbers(read_lines(spark, root, "number_lines"))


def even_odd(spark: SparkSession, root: str) -> DataFrame:
    """Each integer line with its ``even``/``odd`` label."""
    nums = decode_numbers(spark, root).select("line_id", "value")
    return by_label(route(nums, parity_rules()))


def route_number_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sum per label, each row carrying every label it meets.

    One pass writes each label's rows to a folder of its own, from which they are counted.
    """
    path = new_job_dir(spark, "number-labels") + "/labels"
    number_labels_rows(spark, root).write.partitionBy("label").parquet(path)
    labelled = spark.read.schema("line_id bigint, value int, label string").parquet(path)
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                         exact_long_sum("value", "label total").alias("total"))


def number_labels_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per integer line and label, ready for a write partitioned by label."""
    nums = decode_numbers(spark, root).select("line_id", "value")
    return by_label(route(nums, number_rules()))


# --- text lines -------------------------------------------------------------------------------

def _text(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root, "text_lines")


def count_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct line, compared exactly."""
    return _text(spark, root).groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("n"))


def lines_starting_with_n(spark: SparkSession, root: str, prefix: str = "N") -> DataFrame:
    """Lines whose first code point is ``prefix``, compared exactly."""
    return _text(spark, root).where(F.col("value").startswith(prefix)).select("line_id", "value")


def prefix_count(spark: SparkSession, root: str, prefix: str = "N") -> DataFrame:
    """Occurrences of each whole line that starts with ``prefix``."""
    lines = _text(spark, root).where(F.col("value").startswith(prefix))
    return lines.groupBy(F.col("value").alias("line")).agg(F.count(F.lit(1)).alias("n"))


# --- Reference SQL (DuckDB, tables as views under their own names) -----------------------------

_INT = r"'^\s*[+-]?[0-9]+\s*$'"

DECODE_PAIRS_SQL = f"""
SELECT line_id, key, value FROM (
  SELECT line_id, try_cast(trim(split_part(value, ',', 1), ' \t\n\r') AS BIGINT) AS key,
         try_cast(trim(split_part(value, ',', 2), ' \t\n\r') AS BIGINT) AS value
  FROM pair_lines
  WHERE len(string_split(value, ',')) >= 2
    AND regexp_matches(split_part(value, ',', 1), {_INT})
    AND regexp_matches(split_part(value, ',', 2), {_INT}))
WHERE key IS NOT NULL AND value IS NOT NULL
"""

COUNT_WINDOW_PAIRS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) - 1 AS pos FROM ({DECODE_PAIRS_SQL}))
SELECT key, pos // 10 AS batch_no, list(value ORDER BY pos) AS "values", CAST(sum(value) AS BIGINT) AS total
FROM p GROUP BY key, pos // 10 HAVING count(*) = 10
"""

COUNT_WINDOW_PENDING_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) - 1 AS pos FROM ({DECODE_PAIRS_SQL}))
SELECT key, pos // 10 AS next_batch_no, list(value ORDER BY pos) AS pending
FROM p GROUP BY key, pos // 10 HAVING count(*) < 10
"""

PAIR_KEY_COUNTS_SQL = f"""
SELECT key, count(*) AS n, CAST(sum(value) AS DECIMAL(38, 0)) AS total FROM ({DECODE_PAIRS_SQL}) GROUP BY key
"""

DECODE_PROFIT_SQL = f"""
SELECT line_id, arrived, split_part(value, ',', 2) AS "month", split_part(value, ',', 3) AS category,
       split_part(value, ',', 4) AS product,
       CAST(trim(split_part(value, ',', 5), ' \t\n\r') AS INTEGER) AS profit, 1 AS n
FROM profit_lines
WHERE len(string_split(value, ',')) >= 5 AND regexp_matches(split_part(value, ',', 5), {_INT})
  AND try_cast(trim(split_part(value, ',', 5), ' \t\n\r') AS INTEGER) IS NOT NULL
"""

PROFIT_BY_MONTH_CATEGORY_SQL = f"""
SELECT "month", category, CAST(sum(profit) AS BIGINT) AS total, count(*) AS n, count(DISTINCT product) AS products
FROM ({DECODE_PROFIT_SQL}) GROUP BY ALL
"""

PROFIT_DAILY_BY_MONTH_SQL = f"""
SELECT "month", (epoch_us(arrived) // 1000) // 86400000 * 86400000 AS start_ms,
       (epoch_us(arrived) // 1000) // 86400000 * 86400000 + 86399999 AS end_ms,
       arg_min(category, line_id) AS category, arg_min(product, line_id) AS product,
       CAST(sum(profit) AS BIGINT) AS total, count(*) AS n, sum(profit) / count(*) AS average
FROM ({DECODE_PROFIT_SQL}) GROUP BY 1, 2, 3
"""

MONTHLY_PROFIT_SQL = PROFIT_DAILY_BY_MONTH_SQL.replace("86400000", "2000").replace("86399999", "1999")

DECODE_NUMBERS_SQL = f"""
SELECT line_id, arrived, CAST(trim(value, ' \t\n\r') AS INTEGER) AS value FROM number_lines
WHERE regexp_matches(value, {_INT}) AND try_cast(trim(value, ' \t\n\r') AS INTEGER) IS NOT NULL
"""

EVEN_ODD_SQL = f"""
SELECT line_id, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS label FROM ({DECODE_NUMBERS_SQL})
"""

ROUTE_NUMBER_LABELS_SQL = f"""
SELECT label, count(*) AS n, CAST(sum(value) AS BIGINT) AS total FROM (
  SELECT value, unnest(list_filter([CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END,
                                    CASE WHEN value < 0 THEN 'negative' END,
                                    CASE WHEN value = 0 THEN 'zero' END], lambda x: x IS NOT NULL)) AS label
  FROM ({DECODE_NUMBERS_SQL}))
GROUP BY label
"""

COUNT_BY_LINE_SQL = "SELECT value AS line, count(*) AS n FROM text_lines GROUP BY value"

LINES_STARTING_WITH_N_SQL = "SELECT line_id, value FROM text_lines WHERE starts_with(value, 'N')"

PREFIX_COUNT_SQL = "SELECT value AS line, count(*) AS n FROM text_lines WHERE starts_with(value, 'N') GROUP BY value"

BATCHES_OF_TEN_SQL = f"""
SELECT '(' || list_aggregate(list_transform("values", lambda v: ' ' || CAST(v AS VARCHAR)), 'string_agg', '')
       || ',' || CAST(total AS VARCHAR) || ')' AS value
FROM ({COUNT_WINDOW_PAIRS_SQL})
"""


def prefix_count_job(spark: SparkSession, root: str, out: str | None = None,
                     mode: str | None = None) -> DataFrame:
    """Count lines starting with N and write ``line n`` as unquoted text.

    Without ``out`` the job writes to a fresh job folder of its own.  A caller
    who wants an existing ``out`` replaced passes ``mode="overwrite"``.
    Returns the written rows read back as ``line, n``.
    """
    path = out or new_job_dir(spark, "prefix-count") + "/out"
    write_delimited(prefix_count(spark, root), path, sep=" ",
                    mode=mode or ("errorifexists" if out else "overwrite"))
    text = spark.read.text(path, lineSep="\n")
    line = r"(?s)\A(.*) ([0-9]+)\z"
    parts = F.regexp_extract("value", line, 1), F.regexp_extract("value", line, 2)
    return text.select(parts[0].alias("line"), parts[1].cast("bigint").alias("n"))


PROFIT_LINES_INGEST_SQL = f"""
SELECT d.line_id, p.file_name, d.arrived, d."month", d.category, d.product, d.profit
FROM ({DECODE_PROFIT_SQL}) AS d JOIN profit_lines AS p USING (line_id)
"""
