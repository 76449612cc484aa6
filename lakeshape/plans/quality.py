"""Data-quality and profiling jobs over the raw credits and the store visits.

* ``clean_profession_lists`` normalises a comma-separated list column;
* ``quarantine_non_numeric_credits`` splits raw credits into rows whose
  numeric fields parse and rejects naming the failing fields;
* ``visit_hour_bands`` counts visits per part of the day;
* ``approx_distinct_visitors_per_day`` estimates distinct visitors per day
  with a mergeable HyperLogLog++ sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.text import clean_delimited
from lakeshape.operators.quality import band_counts, quarantine
from lakeshape.session import read_table, work_dir

# Parts of the day by hour of the visit: label, first hour, last hour.
DAY_PART_BANDS = (("Bom dia", 0, 11), ("Boa tarde", 12, 17), ("Boa noite", 18, 23))
# Raw placeholder that marks a missing value in the credits file.
MISSING_MARK = "\\N"


def profession_lists(credits: DataFrame) -> DataFrame:
    """Each credit's profession list split, stripped item by item and rejoined with ', '."""
    return credits.select(
        "id", "nomeArtista", F.col("profissao").alias("profissao_raw"), clean_delimited("profissao").alias("profissao")
    )


CLEAN_PROFESSION_LISTS_SQL = """
SELECT id, nomeArtista, profissao AS profissao_raw,
       array_to_string(list_transform(string_split(profissao, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), ', ') AS profissao
FROM film_credits
"""


def clean_profession_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised profession lists of every credit."""
    return profession_lists(read_table(spark, tables_dir, "film_credits"))


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit("")) & (F.col(c) != F.lit(MISSING_MARK))


# Whole numbers with an optional sign, and decimals with a '.' point; white space around allowed.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def credit_number_checks() -> dict[str, Column]:
    """Bad-value predicates of the raw credits' numeric fields, in report order."""
    return {
        "anoLancamento": _filled("anoLancamento") & ~F.col("anoLancamento").rlike(_INTEGER_TEXT),
        "tempoMinutos": _filled("tempoMinutos") & ~F.col("tempoMinutos").rlike(_INTEGER_TEXT),
        "numeroVotos": _filled("numeroVotos") & ~F.col("numeroVotos").rlike(_INTEGER_TEXT),
        "notaMedia": _filled("notaMedia") & ~F.col("notaMedia").rlike(_DECIMAL_TEXT),
    }


def split_credits(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted raw credits, rejected credits with ``bad_columns``)."""
    return quarantine(credits, credit_number_checks())


def _bad_sql(column: str, pattern: str) -> str:
    return (
        f"COALESCE({column} <> '' AND {column} <> '\\N' AND NOT regexp_full_match({column}, '{pattern}'), false)"
    )


QUARANTINE_NON_NUMERIC_CREDITS_SQL = f"""
SELECT id, nomeArtista,
       list_filter([CASE WHEN b1 THEN 'anoLancamento' END, CASE WHEN b2 THEN 'tempoMinutos' END,
                    CASE WHEN b3 THEN 'numeroVotos' END, CASE WHEN b4 THEN 'notaMedia' END], lambda x: x IS NOT NULL) AS bad_columns
FROM (SELECT *,
        {_bad_sql('anoLancamento', '\\s*[+-]?[0-9]+\\s*')} AS b1,
        {_bad_sql('tempoMinutos', '\\s*[+-]?[0-9]+\\s*')} AS b2,
        {_bad_sql('numeroVotos', '\\s*[+-]?[0-9]+\\s*')} AS b3,
        {_bad_sql('notaMedia', '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')} AS b4
      FROM film_credits)
WHERE b1 OR b2 OR b3 OR b4
"""


def quarantine_non_numeric_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted and rejected credits; return the rejects (id, artist, failing fields) read back."""
    accepted, rejected = split_credits(read_table(spark, tables_dir, "film_credits"))
    root = work_dir(spark, "credits-quarantine")
    accepted.write.parquet(f"{root}/accepted")
    rejected.write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/rejected").select("id", "nomeArtista", "bad_columns")


def hour_bands(visits: DataFrame) -> DataFrame:
    """Visits per part of the day of the visit time (as stored, no zone shift)."""
    return band_counts(visits, F.hour("visit_page_date"), DAY_PART_BANDS, count_name="visits")


VISIT_HOUR_BANDS_SQL = """
SELECT band, COUNT(*) AS visits FROM (
  SELECT CASE WHEN hour(visit_page_date) <= 11 THEN 'Bom dia' WHEN hour(visit_page_date) <= 17 THEN 'Boa tarde'
              ELSE 'Boa noite' END AS band
  FROM funnel_visits WHERE visit_page_date IS NOT NULL)
GROUP BY band
"""


def visit_hour_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store visits per part of the day."""
    return hour_bands(read_table(spark, tables_dir, "funnel_visits"))


def approx_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer ids per visit day; nulls count as nobody, but their days stay."""
    return visits.groupBy(F.to_date("visit_page_date").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("visitors")
    )


def approx_distinct_visitors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors each day, approximately."""
    return approx_visitors(read_table(spark, tables_dir, "funnel_visits"))
