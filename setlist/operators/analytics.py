"""Analytics over the warehouse and landed documents: trends, churn, similarity, graphs, models.

Scale notes per operator are in the docstrings.  The recurring rules: series
windows are partitioned by an entity whose rows are bounded by the number of
stored days; set comparisons join on ``(entity, member)`` so a big playlist is
spread over tasks; similarity joins never pair all members of a group but
use prefix filtering or locality-sensitive hashing to pick candidates, then
verify them exactly.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.functions import share, sorted_set
from setlist.operators.components import component_labels
from setlist.operators.ingest import running_start

# ---------------------------------------------------------------------------
# Series


def popularity_trend(facts: DataFrame) -> DataFrame:
    """Per track: first and last observed popularity, the change, days observed and the mean.

    One aggregate with ``min_by``/``max_by``; no window, so a long history stays
    a partial aggregation.
    """
    obs = facts.where(F.col("track_popularity").isNotNull())
    return obs.groupBy("track_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("track_popularity", "date").alias("first_popularity"),
        F.max_by("track_popularity", "date").alias("last_popularity"),
        F.count("*").alias("days_observed"),
        F.avg("track_popularity").alias("avg_popularity"),
    ).select(
        "track_id",
        "first_date",
        "last_date",
        F.col("first_popularity").cast("int"),
        F.col("last_popularity").cast("int"),
        (F.col("last_popularity") - F.col("first_popularity")).cast("int").alias("change"),
        F.col("days_observed").cast("long"),
        F.col("avg_popularity").cast("double"),
    )


def follower_growth(facts: DataFrame) -> DataFrame:
    """Per artist: followers on the first and last stored day, growth and relative growth."""
    obs = facts.where(F.col("artist_total_followers").isNotNull())
    g = obs.groupBy("artist_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("artist_total_followers", "date").cast("long").alias("first_followers"),
        F.max_by("artist_total_followers", "date").cast("long").alias("last_followers"),
    )
    growth = F.col("last_followers") - F.col("first_followers")
    return g.select(
        "artist_id",
        "first_date",
        "last_date",
        "first_followers",
        "last_followers",
        growth.alias("growth"),
        F.when(F.col("first_followers") == 0, F.lit(None))
        .otherwise(growth.cast("double") / F.col("first_followers"))
        .alias("growth_pct"),
    )


def daily_changes(series: DataFrame) -> DataFrame:
    """Per playlist and date with an earlier date: the change in size and followers since it.

    The window is partitioned by playlist and holds one row per stored day,
    so its size is bounded by the history length, not by the data volume.
    """
    w = Window.partitionBy("playlist_id").orderBy("date")
    s = series.select(
        "playlist_id",
        "date",
        "playlist_total_tracks",
        "playlist_total_followers",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("playlist_total_tracks").over(w).alias("_pt"),
        F.lag("playlist_total_followers").over(w).alias("_pf"),
    )
    return s.where(F.col("prev_date").isNotNull()).select(
        "playlist_id",
        "date",
        "prev_date",
        (F.col("playlist_total_tracks") - F.col("_pt")).cast("int").alias("delta_tracks"),
        (F.col("playlist_total_followers") - F.col("_pf")).cast("int").alias("delta_followers"),
    )


def track_churn(track_sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Tracks added, removed and kept between each playlist document and its previous one.

    ``track_sets`` holds ``(id, ds, track_id)`` (distinct), ``documents`` one row
    per ``(id, ds)``.  The previous document comes from a window over one row
    per document; set differences are a full outer join on
    ``(id, ds, track_id)``, so a large playlist spreads over many tasks.
    """
    w = Window.partitionBy("id").orderBy("ds")
    pairs = documents.select("id", "ds", F.lag("ds").over(w).alias("prev_ds")).where(F.col("prev_ds").isNotNull())
    cur = track_sets.join(pairs, ["id", "ds"]).select("id", "ds", "track_id", F.lit(1).alias("_c"))
    prev = track_sets.select("id", F.col("ds").alias("prev_ds"), "track_id").join(pairs, ["id", "prev_ds"]).select(
        "id", "ds", "track_id", F.lit(1).alias("_p")
    )
    both = cur.join(prev, ["id", "ds", "track_id"], "full")
    counts = both.groupBy("id", "ds").agg(
        F.count_if(F.col("_p").isNull()).alias("added"),
        F.count_if(F.col("_c").isNull()).alias("removed"),
        F.count_if(F.col("_c").isNotNull() & F.col("_p").isNotNull()).alias("kept"),
    )
    return pairs.join(counts, ["id", "ds"], "left").select(
        F.col("id").alias("playlist_id"),
        "ds",
        "prev_ds",
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )


def top_tracks(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular tracks of each playlist (ties by track id).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a big playlist sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy("playlist_id").orderBy(F.col("track_popularity").desc(), F.col("track_id").asc())
    ranked = tracks.where(F.col("playlist_id").isNotNull() & F.col("track_popularity").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "playlist_id", F.col("rank").cast("int"), "track_id", "track_name", "track_popularity"
    )


# ---------------------------------------------------------------------------
# Genres


def seed_coverage(genres: DataFrame, seed: DataFrame) -> DataFrame:
    """Per playlist: distinct genres, how many the seed maps, the share and the unmapped ones."""
    g = genres.select("playlist_id", "track_genre").distinct()
    seeded = seed.select("playlist_id", "track_genre").distinct().withColumn("_m", F.lit(True))
    marked = g.join(seeded, ["playlist_id", "track_genre"], "left")
    return marked.groupBy("playlist_id").agg(
        F.count("*").cast("long").alias("genres"),
        F.count_if(F.col("_m").isNotNull()).cast("long").alias("mapped"),
        sorted_set(F.when(F.col("_m").isNull(), F.col("track_genre"))).alias("unmapped_genres"),
    ).select(
        "playlist_id",
        "genres",
        "mapped",
        (F.col("mapped") / F.col("genres")).cast("double").alias("coverage"),
        "unmapped_genres",
    )


def genre_pairs(artist_genres: DataFrame) -> DataFrame:
    """Artists holding each pair of genres together.

    Pairs are generated inside each artist's own sorted genre list (a few
    entries, bounded by what the API returns per artist), then counted with a
    partial aggregation.
    """
    per_artist = artist_genres.where(F.col("artist_genre").isNotNull()).groupBy("artist_id").agg(
        sorted_set("artist_genre").alias("g")
    )
    pairs = per_artist.select(
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda a, i: F.transform(
                        F.slice("g", i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    return pairs.groupBy("genre_a", "genre_b").agg(F.count("*").cast("long").alias("artists"))


def artist_reach(bridge: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per album artist: tracks carrying it, playlists of those tracks and their mean popularity."""
    t = tracks.select("track_id", "playlist_id", "track_popularity", F.lit(True).alias("_matched"))
    j = bridge.select("track_artist_id", "track_id").distinct().join(t, "track_id", "left")
    return j.groupBy("track_artist_id").agg(
        F.count_distinct("track_id").cast("long").alias("tracks"),
        F.count_distinct(F.when(F.col("_matched"), F.col("playlist_id"))).cast("long").alias("playlists"),
        F.avg(F.when(F.col("_matched"), F.col("track_popularity"))).cast("double").alias("avg_track_popularity"),
    )


def distinct_tracks_per_genre(artist_genres: DataFrame, bridge: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct tracks per genre with mergeable HLL sketches.

    Sketches combine map-side, so the compilation artist's genres never gather
    raw track ids in one task.  ``lg_k = 14`` gives a relative standard error of
    about 0.8%; below a few hundred distinct ids a sketch counts exactly.
    """
    g = artist_genres.where(F.col("artist_genre").isNotNull()).select("artist_id", F.col("artist_genre").alias("genre"))
    b = bridge.select(F.col("track_artist_id").alias("artist_id"), "track_id")
    pairs = g.join(b, "artist_id")
    return pairs.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("track_id", lg_k)).cast("long").alias("approx_tracks")
    )


def popularity_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact row count and approximate median, 90th and 99th percentile of popularity.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    ``1/accuracy``) that merges map-side.
    """
    obs = facts.where(F.col("track_popularity").isNotNull())
    q = F.percentile_approx("track_popularity", [0.5, 0.9, 0.99], accuracy)
    return obs.groupBy("date").agg(F.count("*").cast("long").alias("rows"), q.alias("_q")).select(
        "date",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# ---------------------------------------------------------------------------
# Set similarity


def _verify_pairs(candidates: DataFrame, members: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Exact overlap and Jaccard for candidate pairs ``(a, b)``; keep those at or above ``threshold``."""
    ma = members.select(F.col("set_id").alias("a"), "member")
    mb = members.select(F.col("set_id").alias("b"), "member")
    shared = candidates.join(ma, "a").join(mb, ["b", "member"]).groupBy("a", "b").agg(
        F.count("*").cast("long").alias("shared")
    )
    sa = sizes.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"))
    j = shared.join(sa, "a").join(sb, "b").withColumn(
        "jaccard", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    )
    return j.where(F.col("jaccard") >= F.lit(threshold)).select("a", "b", "shared", "jaccard")


TOKEN_BLOCK_BITS = 54  # members per block of the prefix rank: 1/1024 of the 64-bit hash range


def similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Exact pairs of sets with Jaccard similarity at or above ``threshold`` (prefix filtering).

    ``members`` holds distinct ``(set_id, member)``.  Prefix filtering holds for
    any fixed global order of members: two sets reaching the threshold share a
    member among the first ``|s| - ceil(t*|s|) + 1`` of each.  Members are
    ordered by frequency class (rare first, so that common members - the ones
    that would make huge candidate groups - fall outside the prefixes), then
    by a 64-bit hash.  A member's rank inside its set comes from a two-level
    running count over hash blocks, so a very large set is spread over many
    tasks.  A size filter drops pairs whose sizes alone rule out the threshold,
    and every candidate is verified exactly.
    """
    freq = members.groupBy("member").agg(F.count("*").alias("_f"))
    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    keyed = members.join(freq, "member").select(
        "set_id",
        "member",
        F.floor(F.log2(F.col("_f"))).cast("int").alias("_fc"),
        F.xxhash64("member").alias("_h"),
        F.lit(1).alias("_one"),
    )
    block = F.col("_fc") * F.lit(1 << 11) + F.shiftright(F.col("_h"), TOKEN_BLOCK_BITS) + F.lit(1 << 10)
    ranks = running_start(keyed, ["set_id"], ["_fc", "_h", "member"], "_one", block)
    ranked = (
        ranks.join(sizes, "set_id")
        .where(F.col("start") + 1 <= F.col("size") - F.ceil(F.col("size") * F.lit(threshold)) + 1)
        .select("set_id", "member", "size")
    )
    left = ranked.select(F.col("set_id").alias("a"), "member", F.col("size").alias("size_a"))
    right = ranked.select(F.col("set_id").alias("b"), "member", F.col("size").alias("size_b"))
    cand = (
        left.join(right, "member")
        .where(F.col("a") < F.col("b"))
        .where(
            (F.col("size_a") >= F.lit(threshold) * F.col("size_b"))
            & (F.col("size_b") >= F.lit(threshold) * F.col("size_a"))
        )
        .select("a", "b")
        .distinct()
    )
    return _verify_pairs(cand, members, sizes, threshold)


def minhash_similar_sets(
    members: DataFrame, threshold: float = 0.5, bands: int = 32, rows: int = 4, seed: int = 7
) -> DataFrame:
    """Approximate similar-set pairs with MinHash locality-sensitive hashing.

    Each set gets ``bands * rows`` MinHash values (one seeded 64-bit hash per
    function, minimum over members - a partial aggregation).  Sets agreeing on
    all values of some band become candidates; a pair with Jaccard ``J`` is a
    candidate with probability ``1 - (1 - J^rows)^bands`` (0.99 at ``J = 0.6``
    for the defaults).  Candidates are then verified on their members, as
    similarity joins on hashed buckets usually are, so every returned value is
    the pair's Jaccard; what is traded is recall, not precision.
    """
    k = bands * rows
    sizes = members.groupBy("set_id").agg(F.count("*").alias("size"))
    sig = members.groupBy("set_id").agg(
        *[F.min(F.xxhash64("member", F.lit(seed * 1_000_003 + i))).alias(f"h{i}") for i in range(k)]
    )
    band_keys = sig.select(
        "set_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("bucket"),
                    )
                    for b in range(bands)
                ]
            )
        ).alias("bk"),
    ).select("set_id", "bk.band", "bk.bucket")
    left = band_keys.select(F.col("set_id").alias("a"), "band", "bucket")
    right = band_keys.select(F.col("set_id").alias("b"), "band", "bucket")
    cand = left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    return _verify_pairs(cand, members, sizes, threshold)


# ---------------------------------------------------------------------------
# Graph


def collaboration_components(bridge: DataFrame) -> DataFrame:
    """Components of the graph linking artists that share a track.

    Rather than pairing every two artists of a track, each artist of a track is
    linked to that track's smallest artist id: the same components with one
    edge per bridge row.
    """
    ta = bridge.where(F.col("track_artist_id").isNotNull()).select("track_id", "track_artist_id").distinct()
    hub = ta.groupBy("track_id").agg(F.min("track_artist_id").alias("hub"))
    edges = ta.join(hub, "track_id").select(F.col("track_artist_id").alias("src"), F.col("hub").alias("dst"))
    alone = ta.select(F.col("track_artist_id").alias("v"), F.col("track_artist_id").alias("label"))
    labels = component_labels(edges).unionByName(alone).groupBy("v").agg(F.min("label").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").cast("long").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("artist_id"), F.col("label").alias("component_id"), "component_size"
    )


def owner_summary(headers: DataFrame) -> DataFrame:
    """Per playlist owner, over each playlist's latest landed document: playlists, tracks, items and followers.

    The latest document per playlist is a ``max_by`` aggregate over one row
    per document; the per-owner sums combine map-side, so the editorial owner
    holding many playlists does not load one task.
    """
    latest = headers.groupBy("id").agg(
        F.max_by(F.struct("ds", "owner_id", "total", "n_items", "followers_total"), F.col("ds")).alias("d")
    ).select("id", "d.*")
    return latest.groupBy("owner_id").agg(
        F.count("*").cast("long").alias("playlists"),
        F.sum("total").cast("long").alias("total_tracks"),
        F.sum("n_items").cast("long").alias("items_landed"),
        F.sum("followers_total").cast("long").alias("followers"),
        F.max("ds").alias("latest_ds"),
    )


# ---------------------------------------------------------------------------
# Shares for one day's documents


def day_genre_mix(categorized_by_day: DataFrame) -> DataFrame:
    """Category mix per landed day and playlist (see ``marts.genre_mix_by_playlist``)."""
    keys = ["ds", "playlist_id"]
    per_cat = categorized_by_day.groupBy(*keys, "genre_category").agg(
        F.count("*").cast("long").alias("genre_category_count")
    )
    totals = categorized_by_day.groupBy(*[F.col(k).alias(f"_t_{k}") for k in keys]).agg(
        F.count("*").cast("long").alias("total_genres_count")
    )
    # null-safe: items of a playlist-less track row keep their own group
    on = F.col("ds").eqNullSafe(F.col("_t_ds")) & F.col("playlist_id").eqNullSafe(F.col("_t_playlist_id"))
    return per_cat.join(totals, on).select(
        *keys,
        "genre_category",
        "genre_category_count",
        "total_genres_count",
        share("genre_category_count", "total_genres_count").alias("genre_category_pct"),
    )


# ---------------------------------------------------------------------------
# Shifts and rules


def popularity_shifts(facts: DataFrame, side: int = 3) -> DataFrame:
    """The day on which each track's popularity shifted most, from the best split of its series in two.

    Each side of a split has at least ``side`` values; the best one has the
    smallest squared differences from the means of its sides, of equals the
    first.  Splits are compared as whole numbers, so ties are exact.  Tracks with
    fewer values, or with equal means on both sides, are left out.  ``clarity``
    is the share of all squared differences that the split explains.

    A track's series is one row of at most one value a day, which the built-in
    array functions scan once.
    """
    series = facts.where("track_popularity is not null").groupBy("track_id").agg(
        F.sort_array(F.collect_list(F.struct("date", F.col("track_popularity").cast("long").alias("v")))).alias("s"),
        F.count("*").alias("n"),
        F.sum(F.col("track_popularity").cast("long")).alias("total"),
        F.sum(F.col("track_popularity").cast("long") ** 2).cast("long").alias("squares"),
    ).where(F.col("n") >= 2 * side)
    # Of a split after k values with sum a, the explained part is (a * n - total * k)^2 / (k * (n - k)), but for a factor.
    step = f"""aggregate(sequence({side}, int(n) - {side}),
        named_struct('a', aggregate(slice(s, 1, {side} - 1), 0L, (t, x) -> t + x.v), 'k', 0, 'sum', 0L, 'gain', cast(-1 as decimal(38, 0)), 'ways', 1L),
        (b, k) -> transform(array(b.a + s[k - 1].v), a ->
            transform(array(cast((a * n - total * k) as decimal(18, 0))), gap ->
                if(cast(gap * gap as decimal(38, 0)) * cast(b.ways as decimal(20, 0)) > b.gain * cast(k * (n - k) as decimal(20, 0)),
                    named_struct('a', a, 'k', k, 'sum', a, 'gain', cast(gap * gap as decimal(38, 0)), 'ways', k * (n - k)),
                    named_struct('a', a, 'k', b.k, 'sum', b.sum, 'gain', b.gain, 'ways', b.ways)))[0])[0])"""
    best = series.withColumn("best", F.expr(step)).where("best.gain > 0")
    before, after = F.col("best.sum") / F.col("best.k"), (F.col("total") - F.col("best.sum")) / (F.col("n") - F.col("best.k"))
    return best.select(
        "track_id",
        F.expr("s[best.k].date").alias("shift_date"),
        before.alias("avg_before"),
        after.alias("avg_after"),
        (after - before).alias("shift"),
        F.expr("double(best.gain) / (double(best.ways) * double(squares * n - total * total))").alias("clarity"),
    )


def genre_rules(artist_genres: DataFrame, seed: DataFrame, artists: int = 3, confidence: float = 0.3) -> DataFrame:
    """Genres that imply another one: frequent sets of genres, mined with FP-growth over the artists.

    A rule needs ``artists`` artists with all its genres and ``confidence``.
    ``lift`` compares that with the share of all artists that have the implied
    genre; ``categories`` are those that the seed gives it.
    """
    held = artist_genres.groupBy("artist_id").agg(F.array_sort(F.collect_set("artist_genre")).alias("items"))
    total = held.count()
    categories = seed.where("track_genre is not null").groupBy(F.col("track_genre").alias("implied_genre")).agg(
        F.array_sort(F.collect_set("genre_category")).alias("categories")
    )
    none = F.array().cast("array<string>")
    if not total:
        return categories.limit(0).select(
            none.alias("genres"), "implied_genre", F.lit(0).cast("long").alias("artists"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("lift"), "categories"
        )
    found = FPGrowth(minSupport=(artists - 0.5) / total, minConfidence=confidence).fit(held).associationRules
    return found.select(
        F.array_sort("antecedent").alias("genres"),
        F.col("consequent")[0].alias("implied_genre"),
        F.round(F.col("support") * total).cast("long").alias("artists"),
        "confidence",
        "lift",
    ).join(categories, "implied_genre", "left").select(
        "genres", "implied_genre", "artists", "confidence", "lift", F.coalesce("categories", none).alias("categories")
    )
