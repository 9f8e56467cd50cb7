-- with: _genre_models
select table_id, playlist_id, playlist_name, track_id, track_genre, track_artist_id, now() as table_created_at from tg
