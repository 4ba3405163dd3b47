"""Suggest a movie's main genre from its overview."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import main_genre
from reelhouse.models.evaluation import (
    TEST,
    TRAIN,
    Predictions,
    evaluate_predictions,
    in_subset,
    assign_subset,
)
from reelhouse.operators.joins import lookup_join
from reelhouse.sources.storage import Scratch, materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Prepended once to every overview. Its count gives the number of movies per genre, and it keeps
# a genre as a candidate even when it shares no words with the overview.
_START_TOKEN = "^"


def suggest_genres(current_movies: DataFrame) -> Predictions:
    """Predict each movie's main genre with multinomial naive Bayes over its full overview.

    The model is a table of counts per word and genre that is joined to the overviews, so the
    vocabulary size is not limited.
    """
    genre = main_genre(F.col("genres_name"))
    words = F.regexp_extract_all(F.lower("overview"), F.lit(_WORD_PATTERN), 0)
    tokenized = current_movies.where(F.col("overview") != "").select(
        "id",
        assign_subset(genre.isNotNull()).alias("subset"),
        genre.alias("main_genre"),
        F.array_prepend(words, _START_TOKEN).alias("words"),
    )
    with Scratch(current_movies.sparkSession, "genres") as scratch:
        movies = scratch.keep(tokenized)
        movie_words = movies.withColumn("word", F.explode("words"))
        word_counts = scratch.keep(
            movie_words.where(in_subset(TRAIN))
            .groupBy("word", F.col("main_genre").alias("genre"))
            .count()
        )
        with_suggestions = movies.drop("words").join(
            _predict_top_genre(movie_words, word_counts), "id", "left"
        )
        predictions = materialize(with_suggestions)

    actual = F.col("main_genre")
    majority_genre = (
        predictions.where(in_subset(TRAIN))
        .agg(F.mode(actual, deterministic=True))
        .first()[0]
    )
    return evaluate_predictions(
        predictions,
        "Share of wrong genres",
        predictions.where(in_subset(TEST)),
        F.avg((actual != F.col("suggested_genre")).cast("int")),
        F.avg((actual != F.lit(majority_genre)).cast("int")),
    )


def _predict_top_genre(movie_words: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Predict each movie's `suggested_genre` with add-one smoothing, ignoring unseen words.

    The smoothing term is the same for all words in a genre, so only nonzero counts are joined.
    """
    genre_counts = F.collect_list(F.struct("genre", "count")).alias("seen")
    vocabulary = word_counts.groupBy("word").agg(genre_counts)
    genre_stats = word_counts.groupBy("genre").agg(
        F.log(F.sum(F.when(F.col("word") == _START_TOKEN, F.col("count")))).alias(
            "prior"
        ),
        F.log(F.sum("count") + vocabulary.count()).alias("cost_per_word"),
    )
    likelihood_terms = (
        lookup_join(movie_words.select("id", "word"), vocabulary, ["word"], "inner")
        .select("id", F.posexplode("seen").alias("place", "in_genre"))
        .groupBy("id", "in_genre.genre")
        .agg(
            F.sum(F.log1p("in_genre.count")).alias("support"),
            F.count_if(F.col("place") == 0).alias("known"),
        )
        .withColumn("known", F.sum("known").over(Window.partitionBy("id")))
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    neg_log_posterior = F.round(F.expr("known * cost_per_word - support - prior"), 9)
    top_genre = F.min_by("genre", F.struct(neg_log_posterior, "genre")).alias(
        "suggested_genre"
    )
    return (
        lookup_join(likelihood_terms, genre_stats, ["genre"], "inner")
        .groupBy("id")
        .agg(top_genre)
    )
