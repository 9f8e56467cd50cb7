"""Learned operators: artist clusters, genre category suggestions and popularity forecasts.

All three train and score with DataFrame operations or Spark ML estimators, so
training data never leaves the executors; at most a handful of fitted
numbers (model weights, a chosen blend) reach the driver.
"""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Artist clusters

FEATURES = 512  # hashed genre features


def genre_tokens(genre):
    """A genre as features: the whole normalized genre plus its words (``dark folk`` -> ``dark``, ``folk``)."""
    norm = F.lower(F.trim(genre))
    words = F.filter(F.split(norm, r"[\s\-/&]+"), lambda w: F.length(w) > 0)
    return F.array_union(F.array(F.concat(F.lit("g:"), norm)), F.transform(words, lambda w: F.concat(F.lit("w:"), w)))


def artist_clusters(artist_genres: DataFrame, k: int = 20, seed: int = 11, max_iter: int = 200) -> DataFrame:
    """Cluster artists by their genre sets with k-means into at most ``k`` clusters.

    Each distinct genre set is one point, so artists with equal sets share a
    cluster.  Genres and their words are hashed to FEATURES dimensions (so the
    centres stay small whatever the number of genres), weighted by IDF so that
    common words such as ``pop`` count less, and compared by cosine distance.
    A warning says so if the centres still move after ``max_iter`` steps.
    Output: ``artist_id, cluster_id, cluster_size, top_genres`` (the three
    genres held by most of the cluster's artists).
    """
    per_artist = artist_genres.groupBy("artist_id").agg(F.array_sort(F.collect_set("artist_genre")).alias("genres"))
    no_genre = F.array(F.lit("(none)"))
    tokens = F.array_distinct(F.flatten(F.transform("genres", genre_tokens)))
    sets = per_artist.select("genres").distinct().select("genres", F.when(F.size("genres") > 0, tokens).otherwise(no_genre).alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES).transform(sets)
    # a word of every set has no weight left, so the counts are kept beside it
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    both = VectorAssembler(inputCols=["tf", "tfidf"], outputCol="both").transform(idf)
    feats = Normalizer(inputCol="both", outputCol="features").transform(both)
    model = KMeans(
        k=k, seed=seed, featuresCol="features", predictionCol="cluster_id", maxIter=max_iter, distanceMeasure="cosine"
    ).fit(feats)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"the clusters still moved after {max_iter} steps", stacklevel=2)
    assigned = per_artist.join(model.transform(feats).select("genres", "cluster_id"), "genres").select("artist_id", "cluster_id")
    sizes = assigned.groupBy("cluster_id").agg(F.count("*").cast("long").alias("cluster_size"))
    genre_counts = (
        artist_genres.where(F.col("artist_genre").isNotNull())
        .select("artist_id", "artist_genre")
        .distinct()
        .join(assigned, "artist_id")
        .groupBy("cluster_id", "artist_genre")
        .agg(F.count("*").alias("n"))
    )
    top = (
        genre_counts.withColumn(
            "r", F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.col("n").desc(), "artist_genre"))
        )
        .where(F.col("r") <= 3)
        .groupBy("cluster_id")
        .agg(F.array_sort(F.collect_list(F.struct("r", "artist_genre"))).alias("t"))
        .select("cluster_id", F.transform("t", lambda x: x["artist_genre"]).alias("top_genres"))
    )
    return assigned.join(sizes, "cluster_id").join(top, "cluster_id", "left").select(
        "artist_id", "cluster_id", "cluster_size", "top_genres"
    )


# ---------------------------------------------------------------------------
# Genre category suggestions

LOCAL_WEIGHT = 2.0  # evidence from the playlist's own seed rows
GLOBAL_WEIGHT = 1.0  # evidence from every playlist's seed rows
PRIOR_WEIGHT = 0.05  # the playlist's own category frequencies, a tie-breaker


def suggest_categories(labels: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Suggest a category for each ``(playlist_id, track_genre)`` of ``unmapped``.

    ``labels`` are seed rows ``(playlist_id, track_genre, genre_category)``.
    Each genre is split into tokens (the whole normalized genre and its words);
    for every token the categories it carries in the seed - within the
    playlist and across all playlists - vote with their shares, and the
    playlist's category frequencies break ties.  The seed is first reduced to
    ``(token, category)`` counts, so scoring joins each unmapped genre to at
    most one row per token and category, never to raw seed rows.
    Falls back to the playlist's most frequent category, then the overall one.
    ``confidence`` is the winning share of all votes.
    """
    lab = labels.where(F.col("track_genre").isNotNull() & F.col("genre_category").isNotNull()).select(
        "playlist_id", "genre_category", F.explode(genre_tokens(F.col("track_genre"))).alias("token")
    )
    glob = lab.groupBy("token", "genre_category").agg(F.count("*").alias("n"))
    glob = glob.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("token")))
    loc = lab.groupBy("playlist_id", "token", "genre_category").agg(F.count("*").alias("n"))
    loc = loc.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("playlist_id", "token")))

    base = labels.where(F.col("track_genre").isNotNull() & F.col("genre_category").isNotNull())
    prior = base.groupBy("playlist_id", "genre_category").agg(F.count("*").alias("n"))
    prior = prior.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("playlist_id")))
    overall = base.groupBy("genre_category").agg(F.count("*").alias("n"))

    u = unmapped.select("playlist_id", "track_genre").distinct()
    ut = u.select("playlist_id", "track_genre", F.explode(genre_tokens(F.col("track_genre"))).alias("token"))
    votes_g = ut.join(glob, "token").select(
        "playlist_id", "track_genre", "genre_category", (F.col("p") * GLOBAL_WEIGHT).alias("s")
    )
    votes_l = ut.join(loc, ["playlist_id", "token"]).select(
        "playlist_id", "track_genre", "genre_category", (F.col("p") * LOCAL_WEIGHT).alias("s")
    )
    votes_p = u.join(prior, "playlist_id").select(
        "playlist_id", "track_genre", "genre_category", (F.col("p") * PRIOR_WEIGHT).alias("s")
    )
    scores = (
        votes_g.unionByName(votes_l)
        .unionByName(votes_p)
        .groupBy("playlist_id", "track_genre", "genre_category")
        .agg(F.sum("s").alias("s"))
    )
    best = scores.groupBy("playlist_id", "track_genre").agg(
        F.max_by("genre_category", F.struct("s", F.col("genre_category"))).alias("suggested_category"),
        (F.max("s") / F.sum("s")).alias("confidence"),
    )
    fallback = overall.select(F.max_by("genre_category", F.struct("n", "genre_category"))).scalar()
    best = best.select(
        F.col("playlist_id").alias("_p"), F.col("track_genre").alias("_g"), "suggested_category", "confidence"
    )
    # null-safe, so genres of tracks without a playlist keep the suggestion scored for them
    on = F.col("playlist_id").eqNullSafe(F.col("_p")) & F.col("track_genre").eqNullSafe(F.col("_g"))
    return (
        u.join(best, on, "left")
        .select(
            "playlist_id",
            "track_genre",
            F.coalesce(F.col("suggested_category"), fallback).alias("suggested_category"),
            F.coalesce(F.col("confidence"), F.lit(0.0)).cast("double").alias("confidence"),
        )
    )


def most_frequent_category(labels: DataFrame, unmapped: DataFrame) -> DataFrame:
    """Baseline: the playlist's most frequent seed category for every unmapped genre."""
    base = labels.where(F.col("genre_category").isNotNull())
    prior = base.groupBy("playlist_id", "genre_category").agg(F.count("*").alias("n"))
    top = prior.groupBy("playlist_id").agg(
        F.max_by("genre_category", F.struct("n", F.col("genre_category"))).alias("suggested_category")
    )
    return unmapped.select("playlist_id", "track_genre").distinct().join(top, "playlist_id", "left")


# ---------------------------------------------------------------------------
# Popularity forecast

BLEND_STEP = 0.1  # grid step of the weights blending last value, overall mean and recent mean


def _history_features(facts: DataFrame, before: F.Column | None = None) -> DataFrame:
    """Per track: last value, mean of all values and mean of the last three, over non-null values."""
    obs = facts.where(F.col("track_popularity").isNotNull())
    if before is not None:
        obs = obs.where(before)
    w = Window.partitionBy("track_id").orderBy(F.col("date").desc())
    recent = obs.withColumn("_r", F.row_number().over(w))
    return recent.groupBy("track_id").agg(
        F.max_by("track_popularity", "date").cast("double").alias("last"),
        F.avg("track_popularity").alias("mean_all"),
        F.avg(F.when(F.col("_r") <= 3, F.col("track_popularity"))).alias("mean_recent"),
        F.max("date").alias("last_date"),
    )


def _blends() -> list[tuple[float, float, float]]:
    steps = int(round(1 / BLEND_STEP))
    return [
        (i * BLEND_STEP, j * BLEND_STEP, (steps - i - j) * BLEND_STEP)
        for i in range(steps + 1)
        for j in range(steps + 1 - i)
    ]


def forecast_popularity(facts: DataFrame) -> DataFrame:
    """Predict each track's next popularity from its stored daily history.

    The prediction blends the last value, the mean of all values and the mean
    of the last three.  The blend weights are chosen on the history itself:
    for every track, predict its last stored value from the values before it
    and keep the weights with the smallest mean absolute error.  The pure last
    value is one of the candidates, so the chosen blend never does worse than
    it on that back-test.  One aggregation scores all candidate blends; only
    their errors reach the driver.
    """
    last_date = facts.where(F.col("track_popularity").isNotNull()).groupBy("track_id").agg(F.max("date").alias("_ld"))
    hist = facts.join(last_date, "track_id")
    target = hist.where(F.col("date") == F.col("_ld")).select("track_id", F.col("track_popularity").cast("double").alias("y"))
    prior = _history_features(hist, F.col("date") < F.col("_ld"))
    test = prior.join(target, "track_id").where(F.col("y").isNotNull())
    blends = _blends()
    errs = test.agg(
        *[
            F.avg(F.abs(F.lit(a) * F.col("last") + F.lit(b) * F.col("mean_all") + F.lit(c) * F.col("mean_recent") - F.col("y"))).alias(f"e{n}")
            for n, (a, b, c) in enumerate(blends)
        ]
    ).first()
    best = (1.0, 0.0, 0.0)
    if errs is not None and errs[0] is not None:
        best_err = errs[0]
        for n, blend in enumerate(blends):
            e = errs[n]
            if e is not None and e < best_err - 1e-12:
                best, best_err = blend, e
    a, b, c = best
    feats = _history_features(facts)
    pred = F.lit(a) * F.col("last") + F.lit(b) * F.col("mean_all") + F.lit(c) * F.col("mean_recent")
    return feats.select(
        "track_id", F.least(F.lit(100.0), F.greatest(F.lit(0.0), pred)).cast("double").alias("predicted_popularity")
    )
