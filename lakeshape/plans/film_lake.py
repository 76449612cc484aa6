"""The film data lake: raw files to trusted tables to the refined model.

Stages, each reading the previous stage's files:

1. **Raw** - the credits pipe-file and the detail JSON arrays land under
   ``Raw/<source>/yyyy/MM/dd``.
2. **Trusted** - ``trusted_credits`` keeps one artist's credits with eight
   columns dropped and four cast leniently; ``trusted_details`` splits the
   nested detail records into a scalar table (``dados_filme``), genre and
   studio dimensions and their bridge tables.
3. **Refined** - the trusted details fully joined with the trusted credits on
   the title id feed ``filme``, ``filme_lucro`` and ``filme_score``; the four
   dimension and bridge tables pass through. Seven Parquet tables per date.

Gap-free ids use distributed numbering (range partitions plus offsets), never
a single-partition window. Dimension joins are left to adaptive execution,
which broadcasts the small dimension at run time. The refined model is keyed
by title id: metrics rebuilt from it assume one detail record per title.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.casts import lenient_float, lenient_int
from lakeshape.operators.modeling import array_bridge, array_dimension
from lakeshape.operators.numbering import sequence_ids
from lakeshape.session import read_table, stored, work_dir
from lakeshape.sources import files, lake

DEFAULT_ARTIST = "Teodoro Valquense"
DEFAULT_RUN_DATE = dt.date(2024, 1, 15)
#: Film rows of one title that meet its scores and profits in one task.
FILM_ROWS_IN_PART = 8
#: Most rows in one file of the stored refined join, as one task can write most of it.
JOINED_ROWS_PER_FILE = 50_000

# Fixed schema of the detail records (the JSON array files of the Raw zone).
DETAILS_SCHEMA = (
    "imdb_id string, lingua_original string, popularidade float, generos array<string>, "
    "produtoras array<string>, orcamento int, receita bigint"
)
TRUSTED_DETAIL_TABLES = ("dados_filme", "genero", "filme_genero", "produtora", "filme_produtora")
REFINED_TABLES = ("filme", "filme_lucro", "filme_score", "genero", "produtora", "filme_genero", "filme_produtora")


# ---------------------------------------------------------------- trusted credits

def credits_trusted(raw: DataFrame, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """One artist's credits, typed: drop eight columns, cast four leniently, rename six."""
    return raw.filter(F.col("nomeArtista") == F.lit(artist)).select(
        F.col("id").alias("imdb_id"),
        F.col("tituloOriginal").alias("titulo"),
        lenient_int("anoLancamento").alias("lancamento"),
        lenient_int("tempoMinutos").alias("duracao_minutos"),
        lenient_float("notaMedia").alias("media_votos"),
        lenient_int("numeroVotos").alias("quantidade_votos"),
        "nomeArtista",
    )


def _lenient_int_sql(column: str) -> str:
    text = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,9))) AS INT) END"
    )


def _lenient_float_sql(column: str) -> str:
    text = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({text} AS FLOAT) END"


TRUSTED_CREDITS_VIEW_SQL = f"""
SELECT id AS imdb_id, tituloOriginal AS titulo,
       {_lenient_int_sql('anoLancamento')} AS lancamento,
       {_lenient_int_sql('tempoMinutos')} AS duracao_minutos,
       {_lenient_float_sql('notaMedia')} AS media_votos,
       {_lenient_int_sql('numeroVotos')} AS quantidade_votos,
       nomeArtista
FROM film_credits WHERE nomeArtista = 'Teodoro Valquense'
"""
TRUSTED_CREDITS_SQL = TRUSTED_CREDITS_VIEW_SQL


def run_trusted_credits(
    spark: SparkSession,
    input_paths: str | list[str],
    target_root: str,
    artist: str = DEFAULT_ARTIST,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    n_files: int = 1,
) -> str:
    """Job: pipe-separated raw credits to the trusted Parquet table; returns its folder."""
    raw = files.read_csv_text(spark, input_paths, sep="|")
    trusted = credits_trusted(raw, artist)
    return lake.write_zone({"credits": trusted}, target_root, run_date, n_files=n_files)["credits"]


def trusted_credits(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Land the credits as a raw pipe file, run the trusted job and read its output back."""
    root = work_dir(spark, "film-lake")
    raw_folder = lake.land_raw(read_table(spark, tables_dir, "film_credits"), root, "input-local", DEFAULT_RUN_DATE, sep="|")
    folder = run_trusted_credits(spark, raw_folder, f"{root}/Trusted/credits", artist)
    return spark.read.parquet(folder)


LAND_RAW_CREDITS_SQL = "SELECT * FROM film_credits"


def land_raw_credits(
    spark: SparkSession, tables_dir: str, run_date: str | dt.date = DEFAULT_RUN_DATE, source: str = "input-local"
) -> DataFrame:
    """Land the credits as raw text records (twice for the same date, as a rerun) and read them back."""
    root = work_dir(spark, "film-lake")
    credits = read_table(spark, tables_dir, "film_credits")
    for _ in range(2):
        folder = lake.land_raw(credits, root, source, run_date, sep="|")
    return lake.read_landed(spark, folder, sep="|")


# ---------------------------------------------------------------- trusted details

def details_scalars(details: DataFrame) -> DataFrame:
    """``dados_filme``: one row per record (repeats kept), budget widened to 64 bits."""
    return details.select(
        "imdb_id", "popularidade", F.col("orcamento").cast("bigint").alias("orcamento"), "receita"
    )


def genre_table(details: DataFrame) -> DataFrame:
    """Genre dimension: distinct genres numbered alphabetically."""
    return array_dimension(details, "generos", "genero", "id_genero")


def studio_table(details: DataFrame) -> DataFrame:
    """Studio dimension: distinct studios numbered alphabetically."""
    return array_dimension(details, "produtoras", "produtora", "id_produtora")


def details_trusted(details: DataFrame, numbered_links: bool = True) -> dict[str, DataFrame]:
    """Nested records to five trusted tables: scalars, two dimensions, two bridges.

    ``numbered_links=False`` leaves out the bridges' own link ids, for callers
    that only follow the links.
    """
    genero = genre_table(details)
    produtora = studio_table(details)
    genre_link = "id_filme_genero" if numbered_links else None
    studio_link = "id_filme_produtora" if numbered_links else None
    return {
        "dados_filme": details_scalars(details),
        "genero": genero,
        "filme_genero": array_bridge(details, "imdb_id", "generos", genero, "genero", "id_genero", genre_link),
        "produtora": produtora,
        "filme_produtora": array_bridge(
            details, "imdb_id", "produtoras", produtora, "produtora", "id_produtora", studio_link
        ),
    }


def run_trusted_details(
    spark: SparkSession, input_path: str, target_root: str, run_date: str | dt.date = DEFAULT_RUN_DATE
) -> dict[str, str]:
    """Job: JSON array detail files to five trusted tables under ``target/yyyy/MM/dd``.

    The arrays are parsed once, into rows that all five tables are built from.
    """
    details = stored(files.read_json_array(spark, input_path, DETAILS_SCHEMA), "parsed-details")
    return lake.write_zone(details_trusted(details), target_root, run_date)


def land_details(details: DataFrame, root: str, run_date: str | dt.date, shards: int | None = None) -> str:
    """Land detail records as JSON array files under ``root/Raw/details/json/yyyy/MM/dd``."""
    target = lake.dated_path(f"{root.rstrip('/')}/Raw/details/json", run_date)
    lake.replace_folder(details.sparkSession, target, lambda folder: files.write_json_array(details, folder, shards))
    return target


TRUSTED_DETAILS_SQL = """
SELECT imdb_id, popularidade, CAST(orcamento AS BIGINT) AS orcamento, receita FROM film_details
"""


def trusted_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the details as JSON arrays, run the trusted job and read ``dados_filme`` back."""
    root = work_dir(spark, "film-lake")
    raw = land_details(read_table(spark, tables_dir, "film_details"), root, DEFAULT_RUN_DATE)
    folders = run_trusted_details(spark, raw, f"{root}/Trusted/details", DEFAULT_RUN_DATE)
    return spark.read.parquet(folders["dados_filme"])


GENRE_DIMENSION_SQL = """
SELECT genero, row_number() OVER (ORDER BY genero) AS id_genero FROM (
  SELECT DISTINCT unnest(generos) AS genero FROM film_details) WHERE genero IS NOT NULL
"""


def genre_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genres numbered from 1 in code-point order."""
    return genre_table(read_table(spark, tables_dir, "film_details"))


STUDIO_DIMENSION_SQL = """
SELECT produtora, row_number() OVER (ORDER BY produtora) AS id_produtora FROM (
  SELECT DISTINCT unnest(produtoras) AS produtora FROM film_details) WHERE produtora IS NOT NULL
"""


def studio_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct studios numbered from 1 in code-point order."""
    return studio_table(read_table(spark, tables_dir, "film_details"))


FILM_GENRE_BRIDGE_SQL = f"""
WITH dim AS ({GENRE_DIMENSION_SQL}),
pairs AS (SELECT imdb_id, unnest(generos) AS genero FROM film_details)
SELECT p.imdb_id, d.id_genero, row_number() OVER (ORDER BY p.genero, p.imdb_id) AS id_filme_genero
FROM pairs p JOIN dim d ON p.genero = d.genero
"""


def film_genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-to-genre links with their own gap-free id."""
    details = read_table(spark, tables_dir, "film_details")
    return array_bridge(details, "imdb_id", "generos", genre_table(details), "genero", "id_genero", "id_filme_genero")


FILM_STUDIO_BRIDGE_SQL = f"""
WITH dim AS ({STUDIO_DIMENSION_SQL}),
pairs AS (SELECT imdb_id, unnest(produtoras) AS produtora FROM film_details)
SELECT p.imdb_id, d.id_produtora, row_number() OVER (ORDER BY p.produtora, p.imdb_id) AS id_filme_produtora
FROM pairs p JOIN dim d ON p.produtora = d.produtora
"""


def film_studio_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-to-studio links with their own gap-free id."""
    details = read_table(spark, tables_dir, "film_details")
    return array_bridge(
        details, "imdb_id", "produtoras", studio_table(details), "produtora", "id_produtora", "id_filme_produtora"
    )


# ---------------------------------------------------------------- refined model

def shared_join(dados_filme: DataFrame, credits: DataFrame) -> DataFrame:
    """Details fully joined with credits on the title id (one coalesced key, m x n rows).

    Written as every credit with its title's details (a left join, which
    adaptive execution can split when one title holds many credits) plus the
    details whose title has no credit (an anti join against the credits'
    distinct titles). A plain full outer join would keep every row of a hot
    title in a single task.
    """
    credited = credits.join(dados_filme, "imdb_id", "left")
    details_only = dados_filme.join(credits.select("imdb_id").distinct(), "imdb_id", "left_anti")
    return details_only.unionByName(credited, allowMissingColumns=True)


def titles_table(joined: DataFrame) -> DataFrame:
    """``filme``: descriptive columns of each joined row."""
    return joined.select("imdb_id", "titulo", "lancamento", "duracao_minutos", F.col("nomeArtista").alias("ator"))


def profit_table(joined: DataFrame, numbered: bool = True) -> DataFrame:
    """``filme_lucro``: budget, revenue, 64-bit profit and profit percentage, numbered."""
    lucro = F.col("receita").cast("bigint") - F.col("orcamento").cast("bigint")
    rows = joined.select(
        "imdb_id",
        F.col("orcamento").cast("bigint").alias("orcamento"),
        F.col("receita").cast("bigint").alias("receita"),
        lucro.alias("lucro"),
        (F.try_divide(lucro.cast("double"), F.col("orcamento").cast("double")) * 100).cast("float").alias("percent_lucro"),
    )
    if not numbered:
        return rows
    order = [F.col("imdb_id").asc_nulls_first(), F.col("receita").asc_nulls_first(), F.col("orcamento").asc_nulls_first()]
    return sequence_ids(rows, order, "id_filme_lucro")


def score_table(joined: DataFrame, numbered: bool = True) -> DataFrame:
    """``filme_score``: popularity, mean rating and votes of each joined row, numbered."""
    rows = joined.select("imdb_id", "popularidade", "media_votos", "quantidade_votos")
    if not numbered:
        return rows
    order = [F.col(c).asc_nulls_first() for c in rows.columns]
    return sequence_ids(rows, order, "id_filme_score")


def refined_model(
    trusted: Mapping[str, DataFrame], credits: DataFrame, numbered: bool = True
) -> dict[str, DataFrame]:
    """The seven refined tables from the trusted detail tables and trusted credits.

    The join behind three of them is computed once and stored.
    ``numbered=False`` skips the profit and score tables' own ids (each a
    distributed numbering pass) for callers that join by title id only.
    """
    joined = stored(shared_join(trusted["dados_filme"], credits), "refined-join", JOINED_ROWS_PER_FILE)
    return {
        "filme": titles_table(joined),
        "filme_lucro": profit_table(joined, numbered),
        "filme_score": score_table(joined, numbered),
        "genero": trusted["genero"],
        "produtora": trusted["produtora"],
        "filme_genero": trusted["filme_genero"],
        "filme_produtora": trusted["filme_produtora"],
    }


def _direct_join(spark: SparkSession, tables_dir: str, artist: str) -> DataFrame:
    details = read_table(spark, tables_dir, "film_details")
    credits = credits_trusted(read_table(spark, tables_dir, "film_credits"), artist)
    return shared_join(details_scalars(details), credits)


SHARED_JOIN_SQL = f"""
SELECT COALESCE(d.imdb_id, c.imdb_id) AS imdb_id, d.popularidade, d.orcamento, d.receita,
       c.titulo, c.lancamento, c.duracao_minutos, c.media_votos, c.quantidade_votos, c.nomeArtista
FROM (SELECT imdb_id, popularidade, CAST(orcamento AS BIGINT) AS orcamento, receita FROM film_details) d
FULL OUTER JOIN ({TRUSTED_CREDITS_VIEW_SQL}) c ON d.imdb_id = c.imdb_id
"""

REFINED_TITLES_SQL = f"""
SELECT imdb_id, titulo, lancamento, duracao_minutos, nomeArtista AS ator FROM ({SHARED_JOIN_SQL})
"""


def refined_titles(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The refined film table of the shared join."""
    return titles_table(_direct_join(spark, tables_dir, artist))


REFINED_PROFIT_SQL = f"""
SELECT imdb_id, orcamento, receita, lucro,
       CAST(CAST(lucro AS DOUBLE) / NULLIF(CAST(orcamento AS DOUBLE), 0) * 100 AS FLOAT) AS percent_lucro,
       row_number() OVER (ORDER BY imdb_id NULLS FIRST, receita NULLS FIRST, orcamento NULLS FIRST) AS id_filme_lucro
FROM (SELECT imdb_id, orcamento, receita, receita - orcamento AS lucro FROM ({SHARED_JOIN_SQL}))
"""


def refined_profit(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The refined profit table of the shared join."""
    return profit_table(_direct_join(spark, tables_dir, artist))


REFINED_SCORES_SQL = f"""
SELECT imdb_id, popularidade, media_votos, quantidade_votos,
       row_number() OVER (ORDER BY imdb_id NULLS FIRST, popularidade NULLS FIRST, media_votos NULLS FIRST,
                          quantidade_votos NULLS FIRST) AS id_filme_score
FROM ({SHARED_JOIN_SQL})
"""


def refined_scores(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The refined score table of the shared join."""
    return score_table(_direct_join(spark, tables_dir, artist))


def wide_dataset(model: Mapping[str, DataFrame]) -> DataFrame:
    """One row per film row, genre link and studio link, with its own scores and profit.

    Scores and profit are attached by the film id, so a film's rows meet only
    that film's scores; multiplicities multiply as in any equi-join. A title
    with many film rows thus gives the cube of their number, out of little
    input. Its film rows are therefore cut into parts, each of which meets all
    the title's scores and profits in a task of its own.
    """
    within_title = Window.partitionBy("imdb_id").orderBy("titulo", "lancamento", "duracao_minutos", "ator")
    films = model["filme"].filter(F.col("imdb_id").isNotNull()).withColumn(
        "__part", F.floor((F.row_number().over(within_title) - 1) / FILM_ROWS_IN_PART)
    )
    parts = films.select("imdb_id", "__part").distinct()
    scores = model["filme_score"].select("imdb_id", "popularidade", "media_votos", "quantidade_votos")
    profits = model["filme_lucro"].select("imdb_id", "orcamento", "receita", "lucro", "percent_lucro")
    # A fixed number of partitions: they are small before the last joins, and would be merged into a few.
    tasks = int(films.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        films
        .join(model["filme_genero"].select("imdb_id", "id_genero"), "imdb_id")
        .join(model["genero"], "id_genero")
        .join(model["filme_produtora"].select("imdb_id", "id_produtora"), "imdb_id")
        .join(model["produtora"], "id_produtora")
        .repartition(tasks, "imdb_id", "__part")
        .join(parts.join(scores, "imdb_id"), ["imdb_id", "__part"], "left")
        .join(parts.join(profits, "imdb_id"), ["imdb_id", "__part"], "left")
        .select(
            "imdb_id", "titulo", "lancamento", "duracao_minutos", "ator", "id_genero", "genero",
            "id_produtora", "produtora", "popularidade", "media_votos", "quantidade_votos",
            "orcamento", "receita", "lucro", "percent_lucro",
        )
    )


FILM_WIDE_DATASET_SQL = f"""
WITH j AS ({SHARED_JOIN_SQL}),
g AS ({GENRE_DIMENSION_SQL}),
s AS ({STUDIO_DIMENSION_SQL}),
fg AS (SELECT imdb_id, unnest(generos) AS genero FROM film_details),
fs AS (SELECT imdb_id, unnest(produtoras) AS produtora FROM film_details)
SELECT f.imdb_id, f.titulo, f.lancamento, f.duracao_minutos, f.nomeArtista AS ator, g.id_genero, g.genero,
       s.id_produtora, s.produtora, sc.popularidade, sc.media_votos, sc.quantidade_votos,
       lu.orcamento, lu.receita, lu.receita - lu.orcamento AS lucro,
       CAST(CAST(lu.receita - lu.orcamento AS DOUBLE) / NULLIF(CAST(lu.orcamento AS DOUBLE), 0) * 100 AS FLOAT) AS percent_lucro
FROM j f
JOIN fg ON f.imdb_id = fg.imdb_id JOIN g ON fg.genero = g.genero
JOIN fs ON f.imdb_id = fs.imdb_id JOIN s ON fs.produtora = s.produtora
LEFT JOIN j sc ON f.imdb_id = sc.imdb_id
LEFT JOIN j lu ON f.imdb_id = lu.imdb_id
"""


def film_wide_dataset(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The dashboard's wide dataset over the refined model."""
    details = read_table(spark, tables_dir, "film_details")
    credits = credits_trusted(read_table(spark, tables_dir, "film_credits"), artist)
    model = refined_model(details_trusted(details, numbered_links=False), credits, numbered=False)
    return wide_dataset(model)


# ---------------------------------------------------------------- zone runs

def run_refined(
    spark: SparkSession,
    trusted_database: str,
    target_root: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    credits_table: str = "credits",
) -> dict[str, str]:
    """Job: trusted catalog tables to the seven refined Parquet tables of ``run_date``."""
    trusted = {name: spark.table(f"{trusted_database}.{name}") for name in TRUSTED_DETAIL_TABLES}
    credits = spark.table(f"{trusted_database}.{credits_table}")
    return lake.write_zone(refined_model(trusted, credits), target_root, run_date)


def build_trusted_zone(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    run_date: str | dt.date,
    artist: str,
    database: str,
) -> None:
    """Land both raw sources, run both trusted jobs and register their folders."""
    credits_raw = lake.land_raw(read_table(spark, tables_dir, "film_credits"), root, "input-local", run_date, sep="|")
    details_raw = land_details(read_table(spark, tables_dir, "film_details"), root, run_date)
    folders = run_trusted_details(spark, details_raw, f"{root}/Trusted/details", run_date)
    folders["credits"] = run_trusted_credits(spark, credits_raw, f"{root}/Trusted/credits", artist, run_date)
    lake.register_folders(spark, folders, database)


def refined_counts(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Rows per refined table, read back from its folder."""
    return lake.row_counts(spark, {name: spark.read.parquet(path) for name, path in folders.items()})


def refined_zone_write(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    artist: str = DEFAULT_ARTIST,
    target_root: str | None = None,
) -> DataFrame:
    """Build trusted and refined zones through real folders; rows per refined table.

    The refined tables go under ``target_root`` (by default a fresh work folder).
    """
    root = work_dir(spark, "film-lake")
    database = f"trusted_{root.rsplit('-', 1)[-1]}"
    build_trusted_zone(spark, tables_dir, root, run_date, artist, database)
    folders = run_refined(spark, database, target_root or f"{root}/Refined", run_date)
    return refined_counts(spark, folders)


def refined_rerun_same_date(
    spark: SparkSession,
    tables_dir: str,
    first: str | dt.date = dt.date(2024, 1, 15),
    second: str | dt.date = dt.date(2024, 1, 16),
    artist: str = DEFAULT_ARTIST,
) -> DataFrame:
    """Refined writes for dates D1, D2, then D1 again; rows per date and table afterwards."""
    root = work_dir(spark, "film-lake")
    database = f"trusted_{root.rsplit('-', 1)[-1]}"
    build_trusted_zone(spark, tables_dir, root, first, artist, database)
    for run_date in (first, second, first):
        run_refined(spark, database, f"{root}/Refined", run_date)
    counts = []
    for run_date in (first, second):
        folders = {name: lake.dated_path(f"{root}/Refined", run_date, name) for name in REFINED_TABLES}
        counts.append(refined_counts(spark, folders).select(F.lit(str(lake.as_date(run_date))).cast("date").alias("run_date"), "table_name", "rows"))
    return counts[0].unionByName(counts[1])


def register_zone_tables(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    artist: str = DEFAULT_ARTIST,
    database: str = "refined_zone",
) -> DataFrame:
    """Register each refined folder as a catalog table and count rows through the catalog."""
    root = work_dir(spark, "film-lake")
    trusted_db = f"trusted_{root.rsplit('-', 1)[-1]}"
    build_trusted_zone(spark, tables_dir, root, run_date, artist, trusted_db)
    folders = run_refined(spark, trusted_db, f"{root}/Refined", run_date)
    names = lake.register_folders(spark, folders, database)
    return lake.row_counts(spark, {name.split(".", 1)[1]: spark.table(name) for name in names})


def studio_profit_from_model(model: Mapping[str, DataFrame]) -> DataFrame:
    """Profit per studio from refined tables; all records of a title count for each of its studios."""
    studios = (
        model["filme_produtora"].select("imdb_id", "id_produtora").join(model["produtora"], "id_produtora")
        .select("imdb_id", "produtora").distinct()
    )
    profits = (
        model["filme_lucro"].filter(F.col("orcamento").isNotNull() | F.col("receita").isNotNull())
        .select("imdb_id", "orcamento", "receita", "lucro").distinct()
    )
    joined = studios.join(profits, "imdb_id", "left")
    return joined.groupBy("produtora").agg(
        F.sum("lucro").cast("bigint").alias("lucro_total"), F.count_distinct("imdb_id").alias("filmes")
    )


PROFIT_FROM_MODEL_SQL = """
WITH studios AS (
  SELECT DISTINCT imdb_id, produtora FROM (SELECT imdb_id, unnest(produtoras) AS produtora FROM film_details)
  WHERE produtora IS NOT NULL),
profits AS (
  SELECT DISTINCT imdb_id, CAST(orcamento AS BIGINT) AS orcamento, CAST(receita AS BIGINT) AS receita FROM film_details)
SELECT s.produtora, CAST(SUM(p.receita - p.orcamento) AS BIGINT) AS lucro_total, COUNT(DISTINCT s.imdb_id) AS filmes
FROM studios s LEFT JOIN profits p ON s.imdb_id = p.imdb_id
GROUP BY s.produtora
"""


def film_lake_end_to_end(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    artist: str = DEFAULT_ARTIST,
    database: str = "refined_zone",
) -> DataFrame:
    """Raw landing, trusted zone, refined zone, catalog, then profit per studio."""
    root = work_dir(spark, "film-lake")
    trusted_db = f"trusted_{root.rsplit('-', 1)[-1]}"
    build_trusted_zone(spark, tables_dir, root, run_date, artist, trusted_db)
    folders = run_refined(spark, trusted_db, f"{root}/Refined", run_date)
    names = lake.register_folders(spark, folders, database)
    model = {name.split(".", 1)[1]: spark.table(name) for name in names}
    return studio_profit_from_model(model)


def _refined_counts_sql() -> str:
    sources = {
        "filme": SHARED_JOIN_SQL,
        "filme_lucro": SHARED_JOIN_SQL,
        "filme_score": SHARED_JOIN_SQL,
        "genero": GENRE_DIMENSION_SQL,
        "produtora": STUDIO_DIMENSION_SQL,
        "filme_genero": FILM_GENRE_BRIDGE_SQL,
        "filme_produtora": FILM_STUDIO_BRIDGE_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({sql})) AS rows" for name, sql in sources.items()
    )


REFINED_ZONE_WRITE_SQL = _refined_counts_sql()
REGISTER_ZONE_TABLES_SQL = REFINED_ZONE_WRITE_SQL
REFINED_RERUN_SAME_DATE_SQL = (
    f"SELECT DATE '2024-01-15' AS run_date, table_name, rows FROM ({REFINED_ZONE_WRITE_SQL}) "
    f"UNION ALL SELECT DATE '2024-01-16' AS run_date, table_name, rows FROM ({REFINED_ZONE_WRITE_SQL})"
)
