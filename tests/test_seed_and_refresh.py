"""The genre seed from CSV and as a stored table, and a refresh whose checks fail; all rows are made up."""

import os

import pytest

from setlist.plans import landing
from setlist.sources.files import read_seed


def test_seed_from_csv_keeps_quotes_and_empty_fields(spark, scratch):
    with open(path := os.path.join(scratch, "seed.csv"), "w", encoding="utf-8") as f:
        f.write('playlist_id,track_genre,genre_category\nP1,"rock, ""hard""",Rock\nP1,jazz,\nP2,"two\nlines",é\n')
    assert sorted(map(tuple, read_seed(spark, path).collect())) == [("P1", "jazz", None), ("P1", 'rock, "hard"', "Rock"), ("P2", "two\nlines", "é")]


def test_seed_is_stored_with_repeated_keys_marked(spark, scratch):
    rows = [("P1", "rock", "a"), ("P1", "rock", "b"), ("P1", "rock", "b"), ("P2", "rock", "a"), ("P2", None, "x"), ("P2", None, None)]
    spark.createDataFrame(rows, "playlist_id string, track_genre string, genre_category string").write.parquet(f"{scratch}/genre_categories.parquet")
    landing.load_genre_seed(spark, scratch, f"{scratch}/out")
    stored = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/genre_categories").collect()}
    assert stored == {("P1", "rock", "a", True), ("P1", "rock", "b", True), ("P2", "rock", "a", False), ("P2", None, "x", True), ("P2", None, None, True)}
