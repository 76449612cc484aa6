"""The name-frequency job: type the raw name file, report its figures, save it partitioned.

Raw rows are ``nome, sexo, total, ano`` as text. Typing upper-cases names by
full Unicode rules (``'ß'`` becomes ``'SS'``), reads ``total`` leniently as an
integer and turns a four-digit ``ano`` into 1 January of that year; nothing
fails the job. Reports group by year and sex (nulls are groups of their own)
and pick each sex's single best row. The typed rows are saved as a catalog
table partitioned by ``sexo`` and ``ano``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.casts import lenient_int, year_start
from lakeshape.functions.python import python_upper
from lakeshape.operators.quality import band_counts, quarantine
from lakeshape.operators.ranking import best_row_per_group
from lakeshape.session import read_table, work_dir
from lakeshape.sources import catalog, files

DEFAULT_TABLE = "frequencia_nomes"
# Name-length bands: label, shortest and longest length (inclusive).
NAME_LENGTH_BANDS = (("ate 1", 0, 1), ("2-4", 2, 4), ("5-6", 5, 6), ("7+", 7, None))


def typed_names(raw: DataFrame) -> DataFrame:
    """Raw text rows to ``nome, sexo, total, ano`` (string, string, int, date)."""
    return raw.select(
        F.upper("nome").alias("nome"),
        "sexo",
        lenient_int("total").alias("total"),
        year_start("ano").alias("ano"),
    )


TYPED_NAMES_SQL = """
SELECT upper(nome) AS nome, sexo,
  CASE WHEN regexp_full_match(regexp_replace(total, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(total, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9))) AS INT) END AS total,
  CASE WHEN regexp_full_match(ano, '[0-9]{4}') THEN make_date(CAST(ano AS INT), 1, 1) END AS ano
FROM name_counts
"""


def counts_by_year_sex(names: DataFrame) -> DataFrame:
    """Name rows per year and sex, most recent year first."""
    counts = names.groupBy("ano", "sexo").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("ano").desc_nulls_last(), F.col("sexo").asc_nulls_last())


def totals_by_year_sex(names: DataFrame) -> DataFrame:
    """Summed registrations per year and sex."""
    return names.groupBy("ano", "sexo").agg(F.sum("total").cast("bigint").alias("total_registros"))


def top_name_by_sex(names: DataFrame) -> DataFrame:
    """For F and M, the single row with the most registrations (ties: name, then earliest year)."""
    candidates = names.filter(F.col("sexo").isin("F", "M") & F.col("total").isNotNull())
    sort_key = [-F.col("total").cast("bigint"), F.col("nome"), F.col("ano").isNull(), F.col("ano")]
    return best_row_per_group(candidates, ["sexo"], sort_key, ["nome", "total", "ano"])


def name_length_counts(names: DataFrame) -> DataFrame:
    """Name rows per band of name length (characters after upper-casing)."""
    present = names.filter(F.col("nome").isNotNull())
    return band_counts(present, F.length("nome"), NAME_LENGTH_BANDS)


def name_reports(names: DataFrame) -> dict[str, DataFrame]:
    """The figures the job reports about the typed rows."""
    return {
        "rows": names.agg(F.count(F.lit(1)).alias("rows")),
        "counts_by_year_sex": counts_by_year_sex(names),
        "top_name_per_sex": top_name_by_sex(names),
        "totals_by_year_sex": totals_by_year_sex(names),
    }


def save_partitioned(names: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Save the typed rows as a catalog table partitioned by ``sexo`` and ``ano``."""
    catalog.save_partitioned(names, table, ["sexo", "ano"], fmt)


def run_name_frequency(
    spark: SparkSession, input_path: str, table: str = DEFAULT_TABLE, sep: str = ",", report_dir: str | None = None
) -> dict[str, DataFrame]:
    """Job: raw CSV (header, all text) to typed rows, reports and a partitioned table.

    The reports are computed from the saved table; with ``report_dir`` each is
    also written there as a small Parquet table named after the report.
    """
    names = typed_names(files.read_csv_text(spark, input_path, sep=sep))
    save_partitioned(names, table)
    reports = name_reports(catalog.read_partitioned(spark, table).select("nome", "sexo", "total", "ano"))
    if report_dir:
        for name, report in reports.items():
            report.write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/{name}")
    return reports


def _scratch_database(spark: SparkSession, label: str) -> str:
    """A database for this run's tables, located in the shared work folder."""
    name = f"{label}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{work_dir(spark, label)}'")
    return name


def name_frequency_job(spark: SparkSession, tables_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    """Land the raw file as CSV, run the job and read the typed rows back from the catalog."""
    raw_folder = work_dir(spark, "names-raw")
    files.write_csv(read_table(spark, tables_dir, "name_counts"), raw_folder)
    qualified = f"{_scratch_database(spark, 'names')}.{table}"
    run_name_frequency(spark, raw_folder, qualified, report_dir=work_dir(spark, "names-reports"))
    return catalog.read_partitioned(spark, qualified).select("nome", "sexo", "total", "ano")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_names(read_table(spark, tables_dir, "name_counts"))


NAME_COUNTS_BY_YEAR_SEX_SQL = f"SELECT ano, sexo, COUNT(*) AS count FROM ({TYPED_NAMES_SQL}) GROUP BY ano, sexo"


def name_counts_by_year_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year and sex."""
    return counts_by_year_sex(_typed(spark, tables_dir))


NAME_TOTALS_BY_YEAR_SEX_SQL = f"""
SELECT ano, sexo, CAST(SUM(total) AS BIGINT) AS total_registros FROM ({TYPED_NAMES_SQL}) GROUP BY ano, sexo
"""


def name_totals_by_year_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per year and sex."""
    return totals_by_year_sex(_typed(spark, tables_dir))


TOP_NAME_PER_SEX_SQL = f"""
SELECT sexo, nome, total, ano FROM (
  SELECT *, row_number() OVER (PARTITION BY sexo ORDER BY total DESC, nome, ano NULLS LAST) AS r
  FROM ({TYPED_NAMES_SQL}) WHERE sexo IN ('F', 'M') AND total IS NOT NULL)
WHERE r = 1
"""


def top_name_per_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top row of each sex."""
    return top_name_by_sex(_typed(spark, tables_dir))


NAME_LENGTH_BANDS_SQL = f"""
SELECT band, COUNT(*) AS rows FROM (
  SELECT CASE WHEN length(nome) <= 1 THEN 'ate 1' WHEN length(nome) <= 4 THEN '2-4'
              WHEN length(nome) <= 6 THEN '5-6' ELSE '7+' END AS band
  FROM ({TYPED_NAMES_SQL}) WHERE nome IS NOT NULL)
GROUP BY band
"""


def name_length_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per band of name length."""
    return name_length_counts(_typed(spark, tables_dir))


def approx_names_per_year(names: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct names per year (HyperLogLog++, mergeable across tasks)."""
    dated = names.filter(F.col("ano").isNotNull())
    return dated.groupBy("ano").agg(F.approx_count_distinct("nome", rsd).alias("distinct_names"))


def approx_distinct_names_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names registered each year, approximately."""
    return approx_names_per_year(_typed(spark, tables_dir))


# A whole number with an optional sign, white space around allowed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def name_count_checks(raw: DataFrame) -> dict:
    """Bad-value predicates of the raw name file, in report order."""
    def filled(c: str):
        return F.col(c).isNotNull() & (F.col(c) != F.lit(""))

    return {
        "total": filled("total") & ~F.col("total").rlike(_INTEGER_TEXT),
        "ano": filled("ano") & ~((F.length("ano") == 4) & F.col("ano").rlike("^[0-9]{4}$")),
    }


def split_name_counts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected raw rows with ``bad_columns``)."""
    accepted, rejected = quarantine(raw, name_count_checks(raw))
    return typed_names(accepted), rejected


QUARANTINE_BAD_NAME_COUNTS_SQL = """
SELECT nome, sexo, total, ano,
       CASE WHEN bad_total AND bad_ano THEN ['total', 'ano'] WHEN bad_total THEN ['total'] ELSE ['ano'] END AS bad_columns
FROM (SELECT *,
        COALESCE(total <> '' AND NOT regexp_full_match(total, '\\s*[+-]?[0-9]+\\s*'), false) AS bad_total,
        COALESCE(ano <> '' AND NOT regexp_full_match(ano, '[0-9]{4}'), false) AS bad_ano
      FROM name_counts)
WHERE bad_total OR bad_ano
"""


def quarantine_bad_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted (typed) and rejected rows; return the rejects read back."""
    accepted, rejected = split_name_counts(read_table(spark, tables_dir, "name_counts"))
    root = work_dir(spark, "names-quarantine")
    accepted.write.parquet(f"{root}/accepted")
    rejected.write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/rejected")


PYTHON_UPPER_NAMES_SQL = "SELECT nome AS nome_raw, upper(nome) AS nome FROM name_counts"


def python_upper_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names upper-cased by a Python function (Arrow-batched), null-safe."""
    raw = read_table(spark, tables_dir, "name_counts")
    return raw.select(F.col("nome").alias("nome_raw"), python_upper("nome").alias("nome"))
