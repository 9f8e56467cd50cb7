-- with: _genre_models
select *, now() as table_created_at from artist_sets
