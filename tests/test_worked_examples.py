"""Analyses of the history on a few rows each, with results worked out by hand."""

from datetime import date

from setlist.operators import analytics, quality


def day(n):
    return date(2025, 9, n)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_popularity_trend_skips_days_without_a_value(spark):
    facts = spark.createDataFrame(
        [("a", day(3), 40), ("a", day(1), 10), ("a", day(2), 25), ("a", day(4), None), ("b", day(2), 7), ("c", day(1), None)],
        "track_id string, date date, track_popularity int",
    )
    assert result(analytics.popularity_trend(facts)) == [
        ("a", day(1), day(3), 10, 40, 30, 3, 25.0),
        ("b", day(2), day(2), 7, 7, 0, 1, 7.0),
    ]


def test_follower_growth_has_no_share_of_nothing(spark):
    facts = spark.createDataFrame(
        [("a", day(1), 200), ("a", day(5), 150), ("b", day(1), 0), ("b", day(2), 9), ("c", day(1), None)],
        "artist_id string, date date, artist_total_followers int",
    )
    assert result(analytics.follower_growth(facts)) == [
        ("a", day(1), day(5), 200, 150, -50, -0.25),
        ("b", day(1), day(2), 0, 9, 9, None),
    ]


def test_daily_changes_compare_with_the_stored_day_before(spark):
    series = spark.createDataFrame(
        [("p", day(1), 10, 100), ("p", day(4), 12, 90), ("p", day(5), None, 95), ("q", day(1), 3, 3)],
        "playlist_id string, date date, playlist_total_tracks int, playlist_total_followers int",
    )
    assert result(analytics.daily_changes(series)) == [
        ("p", day(4), day(1), 2, -10),
        ("p", day(5), day(4), None, 5),
    ]


def test_churn_counts_a_playlist_that_was_emptied(spark):
    sets = [("p", day(1), "a"), ("p", day(1), "b"), ("p", day(3), "b"), ("p", day(3), "c"), ("p", day(3), "d"), ("q", day(1), "a")]
    documents = [("p", day(1)), ("p", day(3)), ("p", day(4)), ("p", day(5)), ("q", day(1))]
    churn = analytics.track_churn(
        spark.createDataFrame(sets, "id string, ds date, track_id string"), spark.createDataFrame(documents, "id string, ds date")
    )
    assert result(churn) == [
        ("p", day(3), day(1), 2, 1, 1),
        ("p", day(4), day(3), 0, 3, 0),
        ("p", day(5), day(4), 0, 0, 0),
    ]


def test_seed_coverage_looks_at_the_playlists_own_seed(spark):
    genres = spark.createDataFrame(
        [("p", "rock"), ("p", "rock"), ("p", "zydeco"), ("p", "Folk"), ("p", "jazz"), ("q", "rock")], "playlist_id string, track_genre string"
    )
    seed = spark.createDataFrame(
        [("p", "rock", "x"), ("p", "rock", "y"), ("p", "folk", "x"), ("r", "rock", "x")],
        "playlist_id string, track_genre string, genre_category string",
    )
    assert result(analytics.seed_coverage(genres, seed)) == [
        ("p", 4, 1, 0.25, ["Folk", "jazz", "zydeco"]),
        ("q", 1, 0, 0.0, ["rock"]),
    ]


def test_reach_counts_tracks_that_are_not_stored_but_not_their_playlists(spark):
    bridge = spark.createDataFrame([("x", "a"), ("x", "b"), ("x", "b"), ("x", "gone"), ("y", "gone")], "track_artist_id string, track_id string")
    tracks = spark.createDataFrame([("a", "p", 10), ("b", "p", 40), ("c", "q", 99)], "track_id string, playlist_id string, track_popularity int")
    assert result(analytics.artist_reach(bridge, tracks)) == [("x", 3, 1, 25.0), ("y", 1, 0, None)]


def test_missing_days_lie_within_the_history(spark):
    fact = spark.createDataFrame([(day(2),), (day(2),), (day(5),), (day(6),)], "date date")
    assert result(quality.missing_days(fact, "t")) == [("t", day(3)), ("t", day(4))]
    assert result(quality.missing_days(fact.limit(0), "t")) == []
