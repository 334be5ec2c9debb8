"""Catalogue cleaning: normalise titles and genre tags, and map duplicate movies to one id."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from halfstar.operators.frames import store, sum_by
from halfstar.operators.lookup import Dimension, join_dimensions


def repair_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Clean the movie catalogue and assign each movie a canonical id.

    Returns ``movie_id``, ``kept_id``, ``title``, ``release_year``, ``genres`` and ``n_ratings``.

    Text is normalised to Unicode NFKC with whitespace collapsed. The year is the last parenthesised
    four-digit number in the title. Movies that have a year and case-insensitively equal titles form
    a duplicate group, whose smallest id becomes ``kept_id``. ``genres`` is the sorted union of the
    group's tags, each in its most common spelling, and ``n_ratings`` counts the group's ratings.
    """
    year = regexp_extract("title", r"(?s).*\((\d{4})\)", 1).try_cast("int")
    cleaned = movies.select(
        "movie_id", *(_clean_text(name).alias(name) for name in ("title", "genres"))
    )
    cleaned = store(cleaned.withColumn("release_year", year))
    keyed = cleaned.withColumn(
        "name", when(col("release_year").isNotNull(), lower("title"))
    )
    title_groups = keyed.dropna(subset="name").groupBy("name")
    title_groups = title_groups.agg(
        F.min("movie_id").alias("kept_id"), count("*").alias("n")
    )
    duplicates = Dimension.store(title_groups.filter("n > 1"), "name")
    mapped_movies = join_dimensions(keyed, duplicates).withColumn(
        "kept_id", coalesce("kept_id", "movie_id")
    )
    mapped_movies = store(mapped_movies.drop("name", "n"))

    counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    counts = sum_by(counts.join(mapped_movies, "movie_id"), ["kept_id"], "n_ratings")
    group_summary = Dimension.store(
        _merge_genres(mapped_movies).join(counts, "kept_id", "full"), "kept_id"
    )
    n_ratings = zeroifnull("n_ratings").alias("n_ratings")
    repaired = join_dimensions(mapped_movies.drop("genres"), group_summary)
    return repaired.select(
        "movie_id", "kept_id", "title", "release_year", "genres", n_ratings
    )


def remap_movie_ids(ratings: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace each ``movie_id`` with its ``kept_id``, leaving null and unmapped ids unchanged."""
    changed_ids = Dimension.measure(id_map.filter("movie_id != kept_id"), "movie_id")
    remapped = join_dimensions(ratings, changed_ids).withColumn(
        "movie_id", coalesce("kept_id", "movie_id")
    )
    return remapped.select(ratings.columns)


def _merge_genres(mapped_movies: DataFrame) -> DataFrame:
    tag_array = array_distinct(transform(split("genres", r"\|"), lambda tag: trim(tag)))
    tags = mapped_movies.select("kept_id", explode(tag_array).alias("tag")).filter(
        "tag != ''"
    )
    tags = tags.withColumn("lowered", lower("tag"))
    spelling_counts = tags.groupBy("lowered", "tag").count().groupBy("lowered")
    canonical_tags = spelling_counts.agg(
        F.min(struct(-col("count"), "tag"))["tag"].alias("usual")
    )
    tags_by_movie = join_dimensions(
        tags, Dimension.store(canonical_tags, "lowered")
    ).groupBy("kept_id")
    return tags_by_movie.agg(
        concat_ws("|", sort_array(collect_set("usual"))).alias("genres")
    )


def _clean_text(column: str) -> Column:
    @arrow_udf("string")
    def normalise_unicode(texts: pa.Array) -> pa.Array:
        is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
        non_ascii_texts = texts.filter(is_non_ascii).to_pylist()
        normalised = [unicodedata.normalize("NFKC", text) for text in non_ascii_texts]
        return pc.replace_with_mask(
            texts, is_non_ascii, pa.array(normalised, texts.type)
        )

    return nullif(trim(regexp_replace(normalise_unicode(column), r"\s+", " ")), lit(""))
