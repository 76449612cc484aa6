"""Title enrichment: from one artist's credits to film detail records.

1. ``artist_ids`` - the artist's title ids (repeats kept), saved as a key list;
2. ``resolve_ids`` - each distinct title id to the service's own film id
   through its ``find`` reply (the first element of ``movie_results``);
3. ``fetch_details`` - each distinct film id's ``movie`` reply projected to
   seven fields, kept when the reply carries an ``original_title``.

Misses never disappear silently: each stage returns a rejects table with the
key and a reason. Replies come either from a recorded reply table, joined on
the request key, or from live calls (``sources.replies.fetch_replies``) that
are stored first and then parsed by the same code.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.arrays import first_field, pluck_field
from lakeshape.session import read_table, stored, work_dir
from lakeshape.sources import files, lake
from lakeshape.sources.replies import Coverage, ReplyStore, fetch_replies, latest_replies

DEFAULT_ARTIST = "Teodoro Valquense"
DEFAULT_SERVICE = "film-service"
DEFAULT_RUN_DATE = dt.date(2024, 1, 15)

FIND_SCHEMA = "movie_results array<struct<id: bigint>>"
DETAIL_SCHEMA = (
    "original_title string, imdb_id string, original_language string, popularity double, "
    "genres array<struct<name: string>>, production_companies array<struct<name: string>>, "
    "budget bigint, revenue bigint"
)
NO_REPLY = "no reply"
MALFORMED = "malformed"
NO_RESULT = "no result"
NO_TITLE = "no title"


def is_json_object(body: Column) -> Column:
    """Whether the whole body is one object in strict JSON, with nothing behind it."""
    # An array around the body fails to parse if anything follows the object.
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    one = F.try_variant_get(whole, "$[1]", "variant").isNull() & body.rlike(r"(?s)^\s*\{.*\}\s*\z")
    return whole.isNotNull() & one


def artist_ids(credits: DataFrame, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Title ids of the artist's credit rows (exact name match, repeats kept)."""
    return credits.filter(F.col("nomeArtista") == F.lit(artist)).select(F.col("id").alias("imdb_id"))


def _tagged_ids(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """``imdb_id, id_movie, reason`` for each distinct key; ``reason`` says why it was not resolved."""
    distinct_keys = keys.select("imdb_id").distinct()
    found = latest_replies(replies, "find").withColumnRenamed("request_key", "imdb_id")
    joined = distinct_keys.join(found, "imdb_id", "left")
    first_id = first_field(F.from_json("body", FIND_SCHEMA)["movie_results"], "id")
    reason = (
        F.when(F.col("body").isNull(), F.lit(NO_REPLY))
        .when(~is_json_object(F.col("body")), F.lit(MALFORMED))
        .when(first_id.isNull(), F.lit(NO_RESULT))
    )
    return joined.select("imdb_id", first_id.alias("id_movie"), reason.alias("reason"))


def _split_ids(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    missed = F.col("reason").isNotNull()
    return tagged.filter(~missed).select("imdb_id", "id_movie"), tagged.filter(missed).select("imdb_id", "reason")


def resolve_ids(keys: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved ``imdb_id, id_movie``, rejects ``imdb_id, reason``) from ``find`` replies."""
    return _split_ids(_tagged_ids(keys, replies))


def _tagged_details(resolved: DataFrame, replies: DataFrame) -> DataFrame:
    """``id_movie``, the parsed reply ``d`` and the ``reason`` why it is not kept, for each distinct film id."""
    ids = resolved.select("id_movie").distinct().withColumn("request_key", F.col("id_movie").cast("string"))
    joined = ids.join(latest_replies(replies, "movie"), "request_key", "left")
    body = F.col("body")
    reason = (
        F.when(body.isNull(), F.lit(NO_REPLY))
        .when(~is_json_object(body), F.lit(MALFORMED))
        .when(~F.array_contains(F.json_object_keys(body), "original_title"), F.lit(NO_TITLE))
    )
    return joined.select("id_movie", F.from_json(body, DETAIL_SCHEMA).alias("d"), reason.alias("reason"))


def _split_details(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept = tagged.filter(F.col("reason").isNull()).select(
        F.col("d.imdb_id").alias("imdb_id"),
        F.col("d.original_language").alias("lingua_original"),
        F.col("d.popularity").alias("popularidade"),
        pluck_field("d.genres", "name").alias("generos"),
        F.coalesce(pluck_field("d.production_companies", "name"), F.array().cast("array<string>")).alias("produtoras"),
        F.col("d.budget").alias("orcamento"),
        F.col("d.revenue").alias("receita"),
    )
    rejects = tagged.filter(F.col("reason").isNotNull()).select("id_movie", "reason")
    return kept, rejects


def fetch_details(resolved: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(detail records, rejects ``id_movie, reason``) from ``movie`` replies."""
    return _split_details(_tagged_details(resolved, replies))


def _artist_keys(spark: SparkSession, tables_dir: str, artist: str) -> DataFrame:
    return artist_ids(read_table(spark, tables_dir, "film_credits"), artist)


ARTIST_TITLE_IDS_SQL = "SELECT id AS imdb_id FROM film_credits WHERE nomeArtista = 'Teodoro Valquense'"


def artist_title_ids(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """The artist's title ids, saved as a plain key list and read back."""
    folder = work_dir(spark, "artist-ids")
    files.write_key_list(_artist_keys(spark, tables_dir, artist), "imdb_id", folder)
    return spark.read.text(folder).select(F.col("value").alias("imdb_id"))


RESOLVE_TITLE_IDS_SQL = """
WITH keys AS (SELECT DISTINCT id AS imdb_id FROM film_credits WHERE nomeArtista = 'Teodoro Valquense'),
r AS (SELECT request_key, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS vb
      FROM api_responses WHERE request_kind = 'find' AND http_status = 200
      QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT imdb_id, id_movie FROM (
  SELECT k.imdb_id, TRY_CAST(json_extract_string(r.vb, '$.movie_results[0].id') AS BIGINT) AS id_movie
  FROM keys k JOIN r ON r.request_key = k.imdb_id)
WHERE id_movie IS NOT NULL
"""


def resolve_title_ids(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Resolve the artist's title ids through the recorded ``find`` replies."""
    replies = read_table(spark, tables_dir, "api_responses")
    resolved, rejects = resolve_ids(_artist_keys(spark, tables_dir, artist), replies)
    folder = work_dir(spark, "resolved-ids")
    files.write_csv(resolved.select("id_movie"), f"{folder}/ids")
    rejects.write.parquet(f"{folder}/rejects")
    return resolved


FETCH_TITLE_DETAILS_SQL = f"""
WITH resolved AS ({RESOLVE_TITLE_IDS_SQL}),
ids AS (SELECT DISTINCT id_movie FROM resolved),
r AS (SELECT request_key, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS vb
      FROM api_responses WHERE request_kind = 'movie' AND http_status = 200
      QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT json_extract_string(vb, '$.imdb_id') AS imdb_id,
       json_extract_string(vb, '$.original_language') AS lingua_original,
       TRY_CAST(json_extract_string(vb, '$.popularity') AS DOUBLE) AS popularidade,
       CAST(json_extract_string(vb, '$.genres[*].name') AS VARCHAR[]) AS generos,
       CAST(json_extract_string(vb, '$.production_companies[*].name') AS VARCHAR[]) AS produtoras,
       TRY_CAST(json_extract_string(vb, '$.budget') AS BIGINT) AS orcamento,
       TRY_CAST(json_extract_string(vb, '$.revenue') AS BIGINT) AS receita
FROM ids JOIN r ON r.request_key = CAST(ids.id_movie AS VARCHAR)
WHERE vb IS NOT NULL AND json_exists(vb, '$.original_title')
"""


def fetch_title_details(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Detail records of the artist's resolved films, from the recorded ``movie`` replies.

    The raw replies to the films asked for are stored first, and parsed from there.
    """
    replies = read_table(spark, tables_dir, "api_responses")
    resolved = stored(resolve_ids(_artist_keys(spark, tables_dir, artist), replies)[0], "resolved-ids")
    asked = resolved.select(F.col("id_movie").cast("string").alias("request_key"))
    raw = replies.filter(F.col("request_kind") == "movie").join(asked, "request_key", "left_semi")
    details, rejects = fetch_details(resolved, stored(raw, "raw-replies"))
    rejects.write.parquet(work_dir(spark, "detail-rejects"))
    return details


def run_enrichment(
    credits: DataFrame,
    replies: DataFrame,
    root: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    artist: str = DEFAULT_ARTIST,
    service: str = DEFAULT_SERVICE,
    shards: int | None = None,
) -> dict[str, str]:
    """Whole enrichment run; writes every artefact under ``root/Raw/<service>/<format>/yyyy/MM/dd``.

    Writes the key list, the resolved-id CSV (header ``id_movie``), the detail
    records as JSON arrays and both rejects tables; a failed write raises and
    fails the run, and leaves what an earlier run of the date wrote there. Replies
    are looked up and parsed once. Returns the folders written.
    """
    spark = credits.sparkSession

    def folder(fmt: str) -> str:
        return lake.dated_path(f"{root.rstrip('/')}/Raw/{service}/{fmt}", run_date)

    keys = artist_ids(credits, artist)
    resolved, id_rejects = _split_ids(stored(_tagged_ids(keys, replies), "tagged-ids"))
    details, detail_rejects = _split_details(stored(_tagged_details(resolved, replies), "tagged-details"))
    paths = {
        "keys": f"{folder('txt')}/imdb_ids",
        "resolved": f"{folder('csv')}/resolved_ids",
        "details": f"{folder('json')}/details",
        "id_rejects": f"{folder('parquet')}/id_rejects",
        "detail_rejects": f"{folder('parquet')}/detail_rejects",
    }
    lake.replace_folder(spark, paths["keys"], lambda path: files.write_key_list(keys, "imdb_id", path))
    lake.replace_folder(spark, paths["resolved"], lambda path: files.write_csv(resolved.select("id_movie"), path))
    lake.replace_folder(spark, paths["details"], lambda path: files.write_json_array(details, path, shards))
    lake.replace_folder(spark, paths["id_rejects"], id_rejects.write.parquet)
    lake.replace_folder(spark, paths["detail_rejects"], detail_rejects.write.parquet)
    return paths


ENRICHED_SCHEMA = (
    "imdb_id string, lingua_original string, popularidade double, generos array<string>, "
    "produtoras array<string>, orcamento bigint, receita bigint"
)


def enrich_titles(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Run the enrichment against the recorded replies and read the JSON array output back."""
    paths = run_enrichment(
        read_table(spark, tables_dir, "film_credits"),
        read_table(spark, tables_dir, "api_responses"),
        work_dir(spark, "enrichment"),
        artist=artist,
    )
    return files.read_json_array(spark, paths["details"], ENRICHED_SCHEMA)


def live_title_enrichment(
    credits: DataFrame,
    transport,
    root: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    artist: str = DEFAULT_ARTIST,
    concurrency: int = 8,
) -> dict[str, str]:
    """Enrichment against the live service: call, store raw replies, then parse them.

    ``transport`` is a callable ``(kind, key) -> (status, body)`` such as
    ``sources.replies.HttpTransport``. Replies are kept under the run date, so a
    repeated run of the date only calls for what is still missing.
    """
    kept = lake.dated_path(f"{root.rstrip('/')}/Raw/{DEFAULT_SERVICE}/replies", run_date)
    store = ReplyStore(credits.sparkSession, kept)
    ask = functools.partial(fetch_replies, key_col="request_key", transport=transport, concurrency=concurrency)
    return resume_enrichment(credits, store, ask, root, run_date, artist)[0]


def resume_enrichment(
    credits: DataFrame,
    store: ReplyStore,
    ask: Callable[..., DataFrame],
    root: str,
    run_date: str | dt.date = DEFAULT_RUN_DATE,
    artist: str = DEFAULT_ARTIST,
) -> tuple[dict[str, str], list[Coverage]]:
    """Finish an enrichment with the replies in ``store``, asking the service only for those it lacks.

    ``ask(keys, kind=...)`` returns replies to a table of distinct ``request_key``.
    Each is stored before it is parsed. Returns the folders written, and how many
    keys of each kind were served from the store and by the service.
    """
    keys = artist_ids(credits, artist)
    found = store.complete(keys.select(F.col("imdb_id").alias("request_key")), "find", ask)
    resolved = resolve_ids(keys, store.replies())[0].select(F.col("id_movie").cast("string").alias("request_key"))
    details = store.complete(resolved, "movie", ask)
    return run_enrichment(credits, store.replies(), root, run_date, artist), [found, details]
