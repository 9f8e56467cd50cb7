"""setlist: a Spark engine for daily music-playlist crawls.

It turns landed API pages and artist responses into a warehouse of dimension,
bridge and daily fact tables, keeps them current with keyed upserts, builds
genre and popularity models on them and checks the result.
"""
